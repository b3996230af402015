"""Token counts, token files, pages, conversations and private data on small made-up rows."""

import hashlib
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskflow.llm import binary, chat, html_text, pii, tokens

DOCS = "doc_id bigint, text string, n_tokens int"
# Odd texts: contractions, special strings, rare scripts, control characters, long runs.
TEXTS = ["it's we'll 'tis ''s don't", "a  b\n\n c\t\td  ", "<|endoftext|>x<|endoftext|>", "Ünïcode ½ ² Ⅷ 漢字 😀​　x", "",
         None, "՘꟎ new letters", "x" * 5000, "word " * 60_000, " ", "\x00\x1c\x85 y", "it's we'll 'tis ''s don't"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokens.tokenizer_path())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 1), (None, "no id", 1)], DOCS)


def test_token_counts_equal_the_library(docs, library):
    rows = tokens.count_tokens(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)), text[:40]
        assert r.over_limit == (r.n_tokens > 512)


def test_long_texts_are_cut_between_tokens(library):
    text = "some longer text, isn't it  " * 50
    assert "".join(tokens.pieces(text, 100)) == text
    cut = [i for p in tokens.pieces(text, 100) for i in library.encode(p).ids]
    assert cut == library.encode(text).ids


def test_token_files_round_trip(spark, docs, library, tmp_path):
    binary.write_token_ids(docs, str(tmp_path / "ids"))
    rows = sorted(binary.read_token_ids(spark, str(tmp_path / "ids"), with_ids=True).collect(), key=lambda r: r.start)
    keys = [r.doc_id for r in rows]
    assert keys == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    start = 0
    for r in rows:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, list(r.ids)) == (start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert tokens.count_tokens(none).count() == 0
    binary.write_token_ids(none, str(tmp_path / "none"))
    assert binary.read_token_ids(spark, str(tmp_path / "none")).count() == 0
    trees = pii.fit_trees(none)
    assert pii.find_private(none, trees).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 1, 1 << 40], list(range(0, 90_000, 7)), [3] * 700 + [2**62]])
def test_boundaries_select_every_value(values):
    stored = binary.EliasFano.encode(np.array(values, np.uint64))
    again = binary.EliasFano(stored.n, stored.low_bits, stored.low.tobytes(), stored.high.tobytes())
    assert again.values().tolist() == values
    assert [again.select(i) for i in range(0, len(values), 97)] == values[::97]
    with pytest.raises(IndexError):
        again.select(len(values))


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href=x>Home</a></li><li>About</li></ul></nav><div class="cookie-notice">We use cookies, really many of them, on each page.</div>
<main><h1>A &amp; B</h1><p>First   line<br>goes&nbsp;on <b>here<p>x</p><aside>Side</aside><p>1 &lt; 2 &copy;</p>
<div class="comments"><p>Nice article!</p></div></main><footer>Imprint</footer></body></html>"""


def test_page_keeps_the_article_only():
    assert html_text.main_text(PAGE) == "A & B\nFirst line goes on here\nx\n1 < 2 ©"


def test_page_without_article_element():
    long = "A sentence of the story that goes on for quite some while and says things. " * 3
    page = f"<div>Log in</div><div class=menu>{'<p>Link</p>' * 6}</div><p>{long}</p><p>{long}</p><div class=footer>{'<p>x</p>' * 5}</div>"
    assert html_text.main_text(page).split("\n")[-2:] == [long.strip()] * 2


LONG = "A sentence of the story that goes on for quite some while and says one or two things."
LINKS = "<ul><li><a href=a>One</a></li><li><a href=b>Two</a></li><li><a href=c>Three</a></li><li><a href=d>Four</a></li></ul>"


def test_short_blocks_in_wrappers_stay():
    page = f"""<body><div>{LINKS}</div><div><div><h1>Title</h1></div></div><div><div><p>{LONG}</p></div></div>
<section><div><h2>Short part</h2></div></section><section><div><p>Few words.</p></div></section>
<table><tbody><tr><td>a</td></tr><tr><td>b</td></tr></tbody></table>{LINKS}<div><div><p>{LONG}</p></div></div>
<div><div><p>The end.</p></div></div><p><a href=x>Read on</a></p><footer>Imprint</footer></body>"""
    assert html_text.main_text(page).split("\n") == [
        "Title", LONG, "Short part", "Few words.", "a", "b", "One", "Two", "Three", "Four", LONG, "The end.", "Read on"]
    assert html_text.main_text("<p>Few words.</p>" + LINKS) == "Few words."


def test_links_inside_an_article_stay():
    page = f"<nav>{LINKS}</nav><article><h1>Title</h1>{LINKS}<p>{LONG}</p><p><a href=x>Read on</a></p></article>{LINKS}"
    assert html_text.main_text(page).split("\n") == ["Title", "One", "Two", "Three", "Four", LONG, "Read on"]


@pytest.mark.parametrize("page", ["", "<", "<p", "<!-- never closed", "<script>x", "<footer>only</footer>", "</p></div>"])
def test_pages_without_text(page):
    assert html_text.main_text(page).strip("<") == ""


@pytest.mark.parametrize("page, text", [
    (f'<div class="content has-sidebar"><p>{LONG}</p></div>', LONG),
    (f'<main><div class="post social-science"><p>{LONG}</p></div></main>', LONG),
    (f"<article><p>Teaser</p></article><div><p>{LONG}</p><p>{LONG}</p></div>", f"Teaser\n{LONG}\n{LONG}"),
    ("<main><p>Hello</p><!-- oops </main><p>more</p>", "Hello"),
    (f'<article><p>{LONG}</p><article class="comment"><p>Nice!</p></article><div id="user-comments">Mine</div></article>', LONG),
    (f"<p>Ad line</p><article><p>{LONG}</p></article><p>Other</p><article><p>Second part</p></article>", f"{LONG}\nSecond part"),
])
def test_page_layouts(page, text):
    assert html_text.main_text(page) == text


def test_many_unclosed_elements_take_linear_time():
    started = time.process_time()
    assert html_text.main_text("<p>" + "<b>" * 40_000 + "x" + "</i>" * 40_000) == "x"
    assert time.process_time() - started < 5


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (1, "u", PAGE)], "page_id bigint, url string, html string")
    assert sorted((r.page_id, r.n_chars) for r in html_text.extract_pages(pages).collect()) == [(1, 39), (1, 39), (2, 0)]


# Made-up turns that imitate the template's own marks, end in escapes or miss parts.
TURNS = [(1, 0, "system", "be brief"), (1, 1, "user", "\\### Assistant: </turn> ok"), (1, 2, "assistant", "\\### Assistant: </turn> ok"),
         (2, 1, "assistant", "#### </turn></turn>\\"), (2, 0, "User", "x\n###"), (2, 3, "a:b\\", ""), (2, None, None, None), (None, 0, "user", "y")]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_conversations(turns)
    read = {(r.conv_id, r.position): (r.role, r.text) for r in chat.read_conversations(formatted).collect()}
    assert read == {(1, 0): TURNS[0][2:], (1, 1): TURNS[1][2:], (1, 2): TURNS[2][2:], (2, 0): ("", ""), (2, 1): TURNS[4][2:],
                    (2, 2): TURNS[3][2:], (2, 3): TURNS[5][2:], (None, 0): TURNS[7][2:]}
    order = {(r.conv_id, r.position): r.in_order for r in formatted.collect()}
    assert [order[1, k] for k in range(3)] == [True] * 3 and not order[2, 2]
    digest = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    lines = "".join(f"{role}\n{text}\n" for _, _, role, text in TURNS[:3])
    assert digest[1].turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert digest[1].loss_sha256 == hashlib.sha256(TURNS[2][3].encode()).hexdigest()
    assert (digest[1].n_turns, digest[1].loss_chars) == (3, len(TURNS[2][3]))


# Made-up addresses and numbers.
PRIVATE = ["a@b.cd%x@y.z 1.2.3.4.5.6.7.8 é1.2.3.256 0001.2.3.4 +1 (2) 3456789)) 😀x@y.zz 4111 1111-1111 1111 4111  1111", None, "",
           "a@b.c.d.e@f.g..h +123456789 1.1.1.300.4.5.6 4111111111111112", "1 " * 30_000, "a@b" + ".c" * 20_000, "9" * 50_000]
FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _holds(kind: str, text: str) -> bool:
    digits = [int(c) for c in re.sub("[^0-9]", "", text)][::-1]
    luhn = sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def test_strict_spans_equal_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id bigint, text string")
    found = pii.find_private(docs, pii.fit_trees(docs))
    for r in found.select("doc_id", pii.describe_spans(F.col("strict_spans")).alias("spans")).collect():
        text = PRIVATE[r.doc_id] or ""
        assert r.spans == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in FORMS.items() for m in re.finditer(p, text) if _holds(k, m[0]))


def test_many_matches_in_one_text(spark):
    # Made-up addresses, more than one chunk of them.
    docs = spark.createDataFrame([(1, "a@b.cd 10.0.0.1 é " * 2000)], "doc_id bigint, text string")
    found = pii.find_private(docs, pii.fit_trees(docs)).first()
    assert [(s.start, s.end) for s in found.strict_spans] == [(18 * i + a, 18 * i + b) for a, b in ((0, 6), (7, 15)) for i in range(2000)]
    assert found.added_spans == []


def test_trees_find_unnamed_secrets_and_redact(spark):
    # Made-up keys: most are named, the last one is not but looks the same.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    docs = spark.createDataFrame([(i, f"token = {k} and more") for i, k in enumerate(keys[:-1])] + [(99, f"value = {keys[-1]} and more")],
                                 "doc_id bigint, text string")
    found = pii.find_private(docs, pii.fit_trees(docs))
    assert found.filter(F.size("added_spans") == 1).count() == 60
    assert pii.redact(found).filter("doc_id = 99").first().text == "value = [secret] and more"


def test_named_secrets_are_found_whatever_the_trees_say(spark):
    # Made-up keys and passwords.  Far more hashes than tokens share the tokens' form.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    texts = [f'"sha": "{k}"' for k in keys[5:]] + [f'token = "{k}"' for k in keys[:5]]
    values = {"password: hunter2": "hunter2", 'Password = "correct horse, battery!"': "correct horse, battery!", "pwd=a!b@c#d$e, next": "a!b@c#d$e",
              "{'api_key': 'short'}": "short", "DB_PASSWORD=letmein.": "letmein"}
    plain = ["The monkey: a banana", "Forgot the password?", "compass: north", "password:\nnext line"]
    docs = spark.createDataFrame(list(enumerate([*texts, *values, *plain])), "doc_id bigint, text string")
    found = pii.find_private(docs, pii.fit_trees(docs))
    spans = {r.text: [s.text for s in r.added_spans] for r in found.collect()}
    assert [spans[t] for t in texts] == [[]] * 55 + [[k] for k in keys[:5]]
    assert {t: spans[t] for t in values} == {t: [v] for t, v in values.items()}
    assert [spans[t] for t in plain] == [[]] * 4
