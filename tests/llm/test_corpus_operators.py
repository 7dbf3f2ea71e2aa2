"""Corpus operators against brute force and round trips, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerwise.llm import exact_dedup, jaccard_join
from ledgerwise.llm.byte_bpe import ByteBpe, encode_texts, encoding_digests
from ledgerwise.llm.decontaminate import find_contamination
from ledgerwise.llm.exact_dedup import distinct_texts, duplicate_groups
from ledgerwise.llm.jaccard_join import similar_groups
from ledgerwise.llm.language import fit_language_model, predict_language
from ledgerwise.llm.main_text import extract_main_text, main_text
from ledgerwise.llm.quality import fit_quality_model, score_quality
from ledgerwise.llm.repeated_lines import without_repeated_passages
from ledgerwise.llm.text_arrays import pieces_of
from ledgerwise.llm.token_files import EliasFano, TokenFile, read_token_files, write_token_files
from ledgerwise.llm.url_rules import Rule, judge_urls
from ledgerwise.session import work_folder

SCHEMA = "doc_id long, text string, lang string, set_id string, row_number int, `group_size` int"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENGLISH = "the river runs along old stone walls while children watch small boats drift towards evening light".split()
FRENCH = "la rivière coule près des vieux murs pendant que les enfants regardent passer les petits bateaux du soir".split()


def prose(seed: int, n: int, words=ENGLISH) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "er", "ly"]) for _ in range(n))


def docs_of(spark, texts, first=0):
    """Rows with columns that clash with the operators' own."""
    rows = [(first + i, t, "en", "x", 7, 8) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Near copies, exact copies, odd and empty texts."""
    base = [prose(i, 60 + i) for i in range(12)]
    near = []
    for i, text in enumerate(base[:6] * 6):
        words = text.split()
        words[(7 * i) % len(words)] = f"changed{i}"
        near.append(" ".join(words))
    regular = "ab"  # a polynomial modulo 2**64 can't tell it from its complement
    while len(regular) < 1024:
        regular += regular.translate({97: "b", 98: "a"})
    odd = [regular, regular.translate({97: "b", 98: "a"}), None, "", " \t\n", "One", "one", "a b c d", "ÉTÉ été 　x", "x" * 5000, "🙂 " * 40, "\x00\x1c tab\x0bend", "A\nB\n\nC"]
    return base + near + odd + [base[0], "  " + base[0].replace(" ", "\n"), base[3].upper()]


def test_exact_copies(spark, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(i)
    want = {}
    for bare, rows in groups.items():
        keep = min(rows, key=lambda i: (-len(texts[i] or ""), i))
        want |= {i: (keep, len(rows), i == keep, hashlib.sha256(bare.encode()).hexdigest()) for i in rows}
    found = duplicate_groups(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want
    kept = distinct_texts(docs_of(spark, texts), memory=2000)  # so little that tasks spill again and again
    assert sorted(r.doc_id for r in kept.collect()) == sorted({v[0] for v in want.values()})
    assert distinct_texts(docs_of(spark, [])).count() == 0


def test_equal_hashes_do_not_make_texts_equal():
    contents = [b"a", b"b", b"a", b"c", b"b"]
    assert exact_dedup.first_equal(contents, np.zeros(5, np.uint64)).tolist() == [0, 1, 0, 3, 1]


def test_exact_copies_with_null_and_repeated_keys(spark):
    rows = [(None, "same text"), (4, "same text"), (4, "same text"), (None, None), (None, "")]
    kept = distinct_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.group_size) for r in kept) == [(-1, 2), (4, 3)]


def brute_groups(texts):
    sets, root = [], list(range(len(texts)))
    for text in texts:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_similar_groups(spark, texts):
    # A chain: each text is similar to the next one, but the first not to the last.
    words = prose(99, 120).split()
    chain = [" ".join(words[4 * k : 4 * k + 80]) for k in range(10)]
    every = texts + chain
    found = similar_groups(docs_of(spark, every)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(every)
    assert similar_groups(docs_of(spark, [])).count() == 0


def test_copies_edited_too_much_are_not_compared_with_each_other(spark, monkeypatch):
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(words)]
    for copy in range(40):  # 40 of its 296 n-grams are its own: just too many to be similar to any other
        edited = list(words)
        for k in range(8):
            edited[7 + 35 * k] = f"edit{copy}x{k}"
        texts.append(" ".join(edited))
    compared, verified = [], jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    found = similar_groups(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts)
    assert sum(compared) < 2 * len(texts)


def test_language_and_quality(spark):
    junk = [" ".join(f"{w}$$$" for w in prose(i, 40).split()) for i in range(60)]
    good = [prose(i, 40) for i in range(60)] + [prose(i, 40, FRENCH) for i in range(60)]
    rows = [(i, t, "fr" if 60 <= i < 120 else "en") for i, t in enumerate(good + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    test = spark.createDataFrame(
        [(0, prose(500, 30), "x"), (1, prose(501, 30, FRENCH), "x"), (2, None, "x"), (3, "123 !", None), (4, "", "x"), (None, "the wall", "x")],
        "doc_id long, text string, score string",
    )
    found = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(test, fit_language_model(docs)).collect()}
    assert [found[k][0] for k in (0, 1, 2, 3, 4, None)] == ["en", "fr", "und", "und", "und", "en"]
    assert found[2][1] == 0 and found[0][1] > 0.9
    unlabelled = fit_language_model(docs.filter("lang IS NULL"))
    assert {r.lang_pred for r in predict_language(test, unlabelled).collect()} == {"und"}

    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 180, 2)], "doc_id long, quality int")
    scored = {r.doc_id: r for r in score_quality(docs, fit_quality_model(docs, labels)).collect()}
    odd_rows = [scored[i] for i in range(1, 180, 2)]  # never learned from
    assert sum(r.predicted == int(r.doc_id < 120) for r in odd_rows) >= 0.95 * len(odd_rows)
    nothing = fit_quality_model(docs, labels.filter("quality > 5"))
    assert {r.score for r in score_quality(test, nothing).collect()} == {0.5}


def test_rare_languages(spark):
    rows = [(prose(i, 40), "en") for i in range(400)] + [(prose(i, 40, FRENCH), "fr") for i in range(3)] + [("123", "xx")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    model = fit_language_model(docs, max_rows=20)
    assert model.labels == ["en", "fr"]
    test = spark.createDataFrame([(0, prose(900, 30, FRENCH)), (1, prose(901, 30)), (2, "река течёт вдоль старых стен")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in predict_language(test, model).collect()}
    assert (found[0], found[1]) == ("fr", "en") and found[2] != "xx"


def test_byte_bpe_like_the_library(spark, texts):
    import tiktoken

    bpe = ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(5)
    mixed = ["".join(rng.choice(" \n\t'sltdrevem19!éß  ") for _ in range(rng.randint(0, 25))) for _ in range(500)]
    every = texts + mixed + ["it's 'season ''s 'll", "don't  stop \n\n now"]
    for r in encode_texts(docs_of(spark, every), bpe).collect():
        assert r.token_ids == library.encode_ordinary(every[r.doc_id] or "") and r.lossless
    for r in encoding_digests(docs_of(spark, every), bpe).collect():
        assert r.decoded_sha256 == hashlib.sha256((every[r.doc_id] or "").encode()).hexdigest()
        ids = np.array(library.encode_ordinary(every[r.doc_id] or ""), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())


def test_long_texts_are_cut_between_words():
    text = "word  and\nword " * 50
    pieces = list(pieces_of(text, 20))
    assert "".join(pieces) == text and len(pieces) > 20
    assert all(p[0].isspace() and not q[-1].isspace() for q, p in zip(pieces, pieces[1:]))


def test_token_files_round_trip(spark, texts):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        told = file.read()
    library = Tokenizer.from_str(told)
    out = work_folder(spark, "test_token_files")
    write_token_files(docs_of(spark, texts).repartition(3), told, out, end_token=2, file_tokens=1000)
    found, start = {r.doc_id: r for r in read_token_files(spark, out).collect()}, 0
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_elias_fano_and_file_layout():
    rng = np.random.default_rng(1)
    for n, most in ((1, 5), (700, 10), (1000, 10**9), (300, 300)):
        values = np.sort(rng.integers(0, most, n))
        code = EliasFano.of(values)
        assert code.values().tolist() == values.tolist() == [code[i] for i in range(n)]
    documents = [np.array(x, np.uint32) for x in ([5, 2], [2], [70000, 1, 2])]
    file = TokenFile.read(TokenFile.write([None, -3, 9], documents) + b"\n")
    assert [file.doc_id(i) for i in range(3)] == [None, -3, 9]
    assert [file.document(i).tolist() for i in range(3)] == [[5, 2], [2], [70000, 1, 2]]


def test_url_rules(spark):
    rules = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/a/b")]
    urls = {
        "http://Example.COM/en/1?x=/fr/": ("example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("com/", "allow"),
        "https://x.net/a/bcd#y": ("net/a/b", "block"),
        "https://x.net/a": (None, "allow"),
        "https://x.com": (None, "allow"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "own") for u in urls], "url string, host string")
    assert {r.url: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == urls


@pytest.mark.parametrize("page", ["<a'" * 300_000, "<a'" * 300_000 + ">", '<b "> "' * 150_000 + "'", "<" * 1_000_000 + ">", "<div>" * 100_000])
def test_no_page_takes_long(page):
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 5


def test_a_page_in_a_form_keeps_its_article():
    said = "This is what the town has to say about the river and its old walls, and it is not all that was said. " * 2
    page = f"<body><form id=all><nav>Home</nav><article><h1>The walls</h1><p>{said}</p></article><footer>Us</footer></form>"
    assert main_text(page) == f"The walls\n{said.strip()}"
    assert main_text(f"<article><p>{said}</p><form><label>Your mail</label><p>Sign up for news</p></form></article>") == said.strip()


def test_main_text(spark):
    page = """<html><head><title>No</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy this now</div>
    <article><h1>Title</h1><p>First &amp; only<br>part <b>bold<p>Second.<div class="comments"><p>I agree</div></article>
    <script>var x = "</p>"</script><footer>&copy; us</footer>"""
    assert main_text(page) == "Title\nFirst & only part bold\nSecond."
    prose_block = "This is what the town has to say about the river and its old walls, and it is not all that was said."
    plain = f"<div>{prose_block}</div><div>Short.</div><p>{prose_block}</p><ul><li><a href=x>More of this and that in the list of the links</a></ul>"
    assert main_text(plain) == f"{prose_block}\nShort.\n{prose_block}"
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<p"), (4, page)], "text long, html string")
    assert sorted(r.n_chars for r in extract_main_text(rows).collect())[-1] == len(main_text(page))
    assert main_text(None) == main_text("") == ""


def test_main_text_in_elements_with_misleading_names():
    story = "This is what the town has to say about the river and its old walls, and it is not all that was said. " * 2
    want = f"Title\n{story.strip()}"
    for name in ("elementor-widget-text-editor", "site no-sidebar", "widget"):
        assert main_text(f'<div class="{name}"><article><h1>Title</h1><p>{story}</p></article></div>') == want
    assert main_text(f'<article><h1>Title</h1><p>{story}</p><div class="site-footer">Call us</div></article>') == want


def test_main_text_outside_of_an_article_element():
    story = "This is what the town has to say about the river and its old walls, and it is not all that was said."
    page = f"<div><p>{story}</p><p>Short.</p><p>{story}</p></div><article><a href=x>More about the town</a></article>"
    assert main_text(page) == f"{story}\nShort.\n{story}"
    assert main_text(page.replace("<a href=x>More", "Read <b>more</b>").replace("</a>", "")).startswith(f"{story}\nShort.\n{story}")


def test_main_text_around_unclosed_elements():
    story = "<p>This is what the town has to say about the river.</p>"
    for before in ("<head><title>No</title><body>", "<button>", "<svg/>", "<svg-icon></svg-icon>", "<select><select><option>No</select>"):
        assert main_text(f"{before}<article>{story}</article><button>No</button><svg><title>No</title></svg>").endswith("the river."), before
    assert main_text(f"<article>{story}<script>var x = '<p>No'") == "This is what the town has to say about the river."


def test_benchmark_passages(spark):
    items = [prose(1000 + i, 25) for i in range(5)] + ["two words", "", None]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    texts = [
        prose(1, 50),
        prose(2, 20) + " -- " + items[0].upper() + ". " + prose(3, 20),
        " ".join(items[1].split()[3:13]),
        " ".join(items[1].split()[3:12]),
        "nothing but Two, WORDS here and two words",
        None,
        "",
        items[2] + "\n" + items[3],
    ]
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs_of(spark, texts), benchmark).collect()}
    assert found == {
        0: (50, 0, []), 1: (65, 25, ["0"]), 2: (10, 10, ["1"]), 3: (9, 0, []), 4: (8, 4, ["5"]),
        5: (0, 0, []), 6: (0, 0, []), 7: (50, 50, ["2", "3"]),
    }
    assert find_contamination(docs_of(spark, texts), benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_repeated_passages(spark):
    passage = prose(7, 20) + "\n\n" + prose(8, 20)
    texts = [f"Own start\n{passage}\nOwn end", f"Yes.\n{passage.upper()}\nOther end", "Yes.\nOther end", None, "", prose(7, 20)]
    found = {r.doc_id: (r.text, len(r.removed)) for r in without_repeated_passages(docs_of(spark, texts)).collect()}
    # "Yes." comes first in document 1, and "Other end" too; such short lines repeat by chance.
    assert found == {0: (texts[0], 0), 1: ("Yes.\n\nOther end", 2), 2: (texts[2], 0), 3: (None, 0), 4: ("", 0), 5: ("", 1)}


def test_repeated_passage_within_longer_lines(spark):
    passage = " ".join(prose(i, 12).capitalize() + "." for i in range(20, 25))
    texts = [f"One own start. {passage} One own end.", f"Another | start. {passage.upper()} Another end.\nLast line", f"{passage[:60]} and more"]
    found = {r.doc_id: (r.text, r.removed) for r in without_repeated_passages(docs_of(spark, texts)).collect()}
    assert [found[i][0] for i in range(3)] == [texts[0], "Another | start. Another end.\nLast line", texts[2]]
    [(number, start, end)] = found[1][1]
    assert number == 0 and texts[1][start:end].strip() == passage.upper()


def test_repeated_single_lines(spark):
    notice = "Released under the terms of the town library."
    texts = [f"First\n{notice}", f"{notice}\nSecond", f"Third. {notice} Fourth.\n{notice}\n{notice}"]
    found = {r.doc_id: (r.text, len(r.removed)) for r in without_repeated_passages(docs_of(spark, texts)).collect()}
    # A single sentence within a longer line is no passage.
    assert found == {0: (texts[0], 0), 1: ("Second", 1), 2: (f"Third. {notice} Fourth.", 2)}
