"""HTML extraction, archives, tokens, packing and quality rules. All texts are made up."""

import hashlib
import os
import random
import time
import zlib

import numpy as np
import tiktoken
import zstandard
from tokenizers import Tokenizer

from kinfold.llm import byte_bpe, html_text, packing, quality_rules, warc

SENTENCE = "A sentence with some words, a comma and a full stop. "


def test_article_text_without_its_surroundings():
    body = "".join(f"<p>{SENTENCE * 2}{i} &amp; more&nbsp;text<br>on <b>two</b> lines" for i in range(4))
    page = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/>Home</a></nav>
      <header>Site</header><div class="cookie-notice"><p>{SENTENCE}</p></div><article><h1>Head</h1>{body}</p>
      <div class=ad>Buy</div><form><label>Mail</label></form><p>End.</p></article>
      <aside><p>{SENTENCE}</p></aside><section id="comments"><p>{SENTENCE * 3}</p></section><footer>(c)</footer></body></html>"""
    expected = ["Head", *(f"{SENTENCE * 2}{i} & more text on two lines" for i in range(4)), "End."]
    assert html_text.main_text(page).split("\n") == expected
    plain = page.replace("article>", "div>").replace("<h1>", "<h2>").replace("</h1>", "</h2>")
    assert html_text.main_text(plain).split("\n") == expected


def test_every_part_of_an_article_is_kept():
    large, small = f"<p>{SENTENCE}</p>" * 6, f"<p>{SENTENCE}</p>" * 2
    expected = ["Head", *[SENTENCE.strip()] * 8]
    for inner in (f"<header><h1>Head</h1></header><div>{large}{small}</div>",
                  f"<h1>Head</h1><section>{large}</section><section>{small}</section>"):
        for tag in ("article", "main", "div"):
            page = f"<nav><a>Home</a></nav><{tag}>{inner.replace('header>', 'section>') if tag == 'div' else inner}</{tag}>"
            assert html_text.main_text(page).split("\n") == expected


def test_names_do_not_hide_the_article():
    body, ad = f"<p>{SENTENCE}</p>" * 4, f'<div class="ad">{SENTENCE * 9}</div>'
    expected = ["Head", *[SENTENCE.strip()] * 4]
    for page in (f'<div class="content has-sidebar"><h1>Head</h1>{body}</div>',
                 f'<div class="no-comments"><h1 class="article-header">Head</h1>{body}</div>',
                 f'<div class="sidebar"><article><h1>Head</h1>{body}</article></div>{ad}',
                 f'<form id="form"><h1>Head</h1>{body}</form>',
                 f'{ad}<article><h1>Head</h1>{body}</article>'):
        assert html_text.main_text(page).split("\n") == expected


def test_captions_belong_to_the_article():
    page = f"<nav><a>Home</a></nav><article><p>{SENTENCE * 4}</p><figure><img src=a><figcaption>A view.</figcaption></figure></article>"
    assert html_text.main_text(page) == f"{(SENTENCE * 4).strip()}\nA view."


def test_pages_with_countless_open_tags():
    started = time.monotonic()
    assert html_text.main_text("Text. " + "<div " * 300_000) == "Text."
    assert html_text.main_text("<div>" * 300_000 + SENTENCE) == SENTENCE.strip()
    assert html_text.main_text(f"<div>{SENTENCE}" * 20_000).count("\n") == 19_999
    assert html_text.main_text("</b></i>" * 200_000 + "<p>one" + '<a "' * 100_000).startswith("one")
    assert time.monotonic() - started < 60


def test_odd_pages():
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<script>a") == ""
    assert html_text.main_text("plain &lt; text") == "plain < text"
    assert html_text.main_text("<p>one<p>two</div></p>") == "one\ntwo"


def test_archives_return_every_payload(spark, tmp_path):
    long = "é" * 50_000 + "\r\n\r\nWARC/1.1\r\n" + "x" * 100_000
    shared = "<p>the same page</p>" * 10
    pages = [(1, "http://a/1", long), (2, None, None), (3, "http://a/3", shared), (4, "u", shared), (5, "u", "short"),
             (6, "u", "short"), (-7, "a\r\nb", shared), (4, "u", shared)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, segment_bytes=4096)
    read = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload"] and bytes(r["payload"]).decode())
            for r in warc.read_archives(spark, path).collect()}
    assert read == {1: ("response", None, long), 2: ("response", None, bytearray()), 3: ("revisit", -7, None),
                    4: ("revisit", -7, None), 5: ("response", None, "short"), 6: ("response", None, "short"),
                    -7: ("response", None, shared)}


def test_every_page_row_has_its_own_record(spark, tmp_path):
    old, new = "<p>the page as it was</p>" * 10, "<p>the page as it is</p>" * 10
    rows = [(1, "u", old), (1, "u", new), (2, "u", new), (None, "u", old), (None, None, "short"), (3, "u", new), (3, "u", new),
            (4, "u", "short"), (4, "u", "short")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = warc.archived_pages(spark, str(tmp_path), str(tmp_path / "archives")).collect()
    expected = [(str(i), len(html), hashlib.sha256(html.encode()).hexdigest()) for i, _, html in rows]
    assert sorted((str(r["page_id"]), r["payload_bytes"], r["payload_digest"]) for r in found) == sorted(expected)
    assert sum(r["record_type"] == "revisit" for r in found) == 4


def test_broken_framing_gives_no_payload():
    framed = warc.chunked(b"abc" * 5000)
    assert warc.dechunked(framed) == b"abc" * 5000
    assert warc.dechunked(framed[:-9]) is None and warc.dechunked(b"zz\r\n") is None


def test_tokens_equal_the_reference_tokenizer():
    ranks = byte_bpe.load_ranks(byte_bpe.default_vocabulary())
    expected = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, decoder = byte_bpe.Encoder(ranks), byte_bpe.StreamDecoder(ranks)
    random.seed(8)
    parts = ["a", "th", "ing", " ", "  ", "\n", "'s", "é", "1", "½", "\x1c", "\x85", "漢", "!!", "😀", "<|endoftext|>", "tion"]
    for _ in range(3000):
        text = "".join(random.choices(parts, k=random.randint(0, 15)))
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == expected.encode_ordinary(text)
        assert "".join([*(decoder.feed([i]) for i in ids), decoder.feed([], final=True)]) == text


def test_words_whose_longest_tokens_do_not_fit_together():
    ranks = byte_bpe.load_ranks(byte_bpe.default_vocabulary())
    expected = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, decoder = byte_bpe.Encoder(ranks), byte_bpe.StreamDecoder(ranks)
    draw = random.Random(9)
    tokens = [t.decode() for t in ranks if t.isalpha()]
    texts = ["".join(draw.choices(tokens, k=draw.randint(2, 8))) for _ in range(3000)]
    for text in [*texts, "".join(draw.choices("abcdefgh", k=100_000)), "漢字" * 40_000]:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode_ordinary(text)
        assert decoder.decode(ids) == text


def test_packed_pieces_give_back_every_token(spark, docs):
    random.seed(4)
    rows = [(i, " ".join(random.choices(["red", "green", "blue,"], k=random.choice([0, 3, 40, 400])))) for i in range(300)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(docs([*rows, (None, None)]).coalesce(1), path, capacity=64, group=100).collect()
    encoder = byte_bpe.Encoder(byte_bpe.load_ranks(path))
    whole = {i: encoder.encode(t) + b"\x01\0\0\0" for i, t in [*rows, (None, None)]}
    own, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert p["start"] * 4 == len(own.setdefault(p["doc_id"], b"")) and p["doc_tokens"] * 4 == len(whole[p["doc_id"]])
        own[p["doc_id"]] += bytes(p["ids"])
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert own == whole
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 64
    assert 64 * len(sequences) - sum(map(len, whole.values())) / 4 < 64 * 5


def test_added_tokens_in_a_text_get_their_own_ids(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["One text. <|endoftext|> Another  <|endoftext|><|endoftext|>\n", "<|endoftext|", "<|endoftext|>"]
    expected = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids + [1] for t in texts]
    pieces = packing.pack_documents(docs(enumerate(texts)), path).collect()
    assert {p["doc_id"]: np.frombuffer(p["ids"], "<u4").tolist() for p in pieces} == dict(enumerate(expected))
    assert expected[2] == [50256, 1]


def test_differencing_gives_near_equal_windows():
    random.seed(6)
    sizes = [random.randint(1, 1000) for _ in range(400)]
    windows = packing.difference(sizes, 20)
    totals = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(400)) and max(totals) - min(totals) < 20


def test_quality_counts_and_verdicts(spark, docs):
    good = " ".join("".join(random.Random(i).choices("etaoinshrdlu", k=2 + i % 7)) for i in range(150))
    noise = "".join(random.Random(1).choices([chr(c) for c in range(33, 127)], k=3000))
    rows = [(1, "a b # |\n\na b # |\nx\x0by"), (2, good), (3, "one two three four " * 40), (4, None), (5, noise)]
    frame = docs(rows)
    got = {r["doc_id"]: r["q"] for r in frame.select("doc_id", quality_rules.quality_report("text").alias("q")).collect()}
    assert [got[1][k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [10, 10, 4, 1, 0]
    assert got[3]["n_repeat_words"] == 160 and got[3]["base_failed"] and not got[3]["kept"]
    assert got[4]["n_words"] == 0 and not got[4]["kept"] and not got[5]["kept"] and not got[2]["base_failed"]
    assert quality_rules.drop_low_quality(frame).columns == frame.columns


def test_compression_tells_repetition_from_prose():
    compressor = zstandard.ZstdCompressor(level=3)
    words = ["".join(random.Random(i).choices("etaoinshrdlu", k=6)) for i in range(200)]
    assert quality_rules.judge(" ".join(w for w in words for _ in range(5)), compressor)[-1] is False


def test_long_prose_is_kept_and_symbol_litter_is_not():
    compressor = zstandard.ZstdCompressor(level=3)
    draw = random.Random(12)
    stems = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(1500)]
    prose = " ".join(draw.choices(stems, [1 / (i + 1) for i in range(1500)], k=70_000))
    for size in (5_000, 35_000, 300_000):
        assert quality_rules.judge(prose[:size], compressor)[-1] is True
    draw = random.Random(3)
    for litter in ("###", " |", "***$$$"):
        for size in (1_500, 5_000, 100_000):
            words = prose[:size].split()
            assert quality_rules.judge(" ".join(w + litter for w in words), compressor)[-1] is False
    # Quotes, brackets and dashes of ordinary prose are no litter, and neither are the symbols of an odd formula.
    marked = " ".join(w + draw.choice(["", "", "", "", "", ",", ".", ";", ")", '"', " -", " & x", " < 3"]) for w in prose[:20_000].split())
    assert quality_rules.judge(marked, compressor)[-1] is True


def test_very_long_white_space_is_packed():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(vocabulary)
    for text in (" " * 1_000_000 + "x", "a<|endoftext|>" + "\n" * 600_000 + " b <|endoftext|>"):
        ids = np.frombuffer(packing.encode(text, vocabulary), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids
