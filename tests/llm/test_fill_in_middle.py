"""Fill-in-the-middle texts against a plain transcription of their definition."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from cohortlens.llm import fill_in_middle as fim

# made up for the tests: no final line feed, empty lines, markers, long lines, letters of many bytes
TEXTS = [
    None, "", "\n", "one line", "a\nb\nc\n", "a\n\n\nb", "has <M> inside\nand more", "ü\n漢字\r\n😀\n x\n",
    "x" * 3000 + "\ny", *("".join(f"line {i} of text {t}\n" for i in range(t * 7)) for t in range(1, 40)),
]


def expected(doc_id, text, seed=7, rearranged=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rearranged:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(rows, shares=fim.Shares()):
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        want = expected(row.doc_id, text, 7, shares.rearranged, shares.suffix_first)
        assert (row.n_lines, row.form, row.prefix_chars, row.middle_chars, row.output) == want
        assert row.output_sha256 == hashlib.sha256(want[-1].encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_texts_follow_the_definition_and_restore(documents):
    docs = documents(list(enumerate(TEXTS))).withColumn("frames", F.lit("clash")).withColumn("form", F.lit("clash"))
    for frame_bytes in (1, 64, fim.FRAME_BYTES):
        rows = fim.fill_in_middle(fim.plan_cuts(fim.compress_documents(docs, frame_bytes), seed=7)).collect()
        assert len(rows) == len(TEXTS)
        assert {r.form for r in rows} == {"plain", "psm", "spm"}
        check(rows)


def test_shares_of_forms(documents):
    compressed = fim.compress_documents(documents(list(enumerate(TEXTS))))
    for shares in (fim.Shares(0, 50), fim.Shares(60, 0), fim.Shares(60, 100)):
        check(fim.fill_in_middle(fim.plan_cuts(compressed, 7, shares)).collect(), shares)


def test_a_cut_opens_one_frame():
    text = "".join(f"line {i}\n" for i in range(1000)).encode()
    frames = [dict(zip(("lines_before", "chars_before", "frame"), f)) for f in fim.compress_text(text, 100)]
    seekable = fim.SeekableText(frames)
    at, place, chars = seekable.seek(500)
    assert len(frames) > 50 and list(seekable.opened) == [at]
    assert chars == text.index(b"line 500\n") and seekable.opened[at][place:].startswith(b"line 500\n")


def test_missing_ids_repeated_rows_and_no_rows(documents):
    rows = fim.fill_in_middle(fim.plan_cuts(fim.compress_documents(documents([(None, "a\nb\n"), (3, "c\n"), (3, "c\n")])), 7))
    got = sorted(map(tuple, rows.collect()), key=str)
    assert len(got) == 3 and got[0] == got[1]
    assert fim.fill_in_middle(fim.plan_cuts(fim.compress_documents(documents([])), 7)).count() == 0
