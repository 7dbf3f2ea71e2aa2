"""User-level batch jobs over the bank tables, one function per job."""
