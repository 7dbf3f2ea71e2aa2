"""Location of the test tables: $TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

import os


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
