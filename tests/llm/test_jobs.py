"""The jobs on a folder of documents and pages: every column against a plain calculation."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers

from panelworks.llm import jobs
from tests.llm.test_duplicates import WORD, expected_groups


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, odd_texts, tmp_path_factory):
    """Invented documents in two languages, and pages of one layout."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [*odd_texts, *[(100 + i, "der Regen und die Wolken sind nicht hier" if i % 2 else "the rain and the clouds are not here") for i in range(40)]]
    rows = [(i, t, None if i < 100 else "de" if i % 2 else "en", "s", len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    html = "<nav><a href=/>Home</a></nav><article><p>Rain  &amp; wind {}.</p></article><footer>Rights</footer>"
    pages = [(i, f"http://www.Example.org/e{'ns'[i % 2]}/{i}?q", html.format(i)) for i in range(40)] + [(40, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{path}/pages.parquet")
    return path, dict(texts)


def rows_of(job, spark, folder):
    path, texts = folder
    found = {r.doc_id: r for r in job(spark, path).collect()}
    assert found.keys() == texts.keys()
    return [(found[i], texts[i] or "") for i in texts]


def test_near_duplicates(spark, folder):
    found = jobs.near_duplicate_documents(spark, folder[0])
    assert found.columns[:4] == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {tuple(r[:4]) for r in found.collect()} == expected_groups(list(folder[1].items()), 3, 85)


def test_encoded_documents(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row, text in rows_of(jobs.encoded_documents, spark, folder):
        ids = [*library.encode(text), library.eos_id()]
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))


def test_exact_duplicates(spark, folder):
    groups = collections.defaultdict(list)
    for i, text in folder[1].items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    for row, text in rows_of(jobs.exact_duplicate_documents, spark, folder):
        normal = re.sub(r"[\x20\x09-\x0D]", "", text)
        kept = min(groups[normal])[1]
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (kept, len(groups[normal]), kept == row.doc_id, sha(normal))


def test_documents_without_repeats(spark, folder):
    seen = set()
    for row, text in sorted(rows_of(jobs.documents_without_repeats, spark, folder)):
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {k for i, w in enumerate(windows) if w in seen for k in range(i, i + 50)}
        seen.update(windows)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(words), len(gone), sha(kept))


def test_judged_documents(spark, folder):
    for row, text in rows_of(jobs.judged_documents, spark, folder):
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(windows)
        repeated = len({k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)})
        assert (row.n_words, row.n_repeat_words) == (len(words), repeated)
        assert row.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words)) and not (row.kept and row.base_failed)


def test_document_languages(spark, folder):
    for row, text in rows_of(jobs.document_languages, spark, folder):
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not re.search(r"[^\W\d_]", text))
        if row.doc_id >= 100:
            assert row.lang_pred == ("de" if row.doc_id % 2 else "en")


def test_packed_documents(spark, folder):
    coder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = jobs.packed_documents(spark, folder[0]).toPandas().sort_values(["doc_id", "start"])
    assert set(pieces.doc_id) == set(folder[1])
    for i, own in pieces.groupby("doc_id"):
        ids = np.array([*coder.encode(folder[1][i] or "", add_special_tokens=False).ids, 1], "<u4")
        assert own.length.sum() == len(ids) and set(own.doc_tokens) == {len(ids)}
        for piece in own.itertuples():
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048


def test_pages(spark, folder):
    texts = {r.page_id: r for r in jobs.page_texts(spark, folder[0]).collect()}
    judged = {r.page_id: r for r in jobs.judged_urls(spark, folder[0]).collect()}
    assert texts.keys() == judged.keys() == set(range(41))
    for i in range(40):
        text = f"Rain & wind {i}."
        assert (texts[i].text, texts[i].n_chars) == (text, len(text))
        rule = "example.org/es/" if i % 2 else "example.org/en/1" if str(i).startswith("1") else "org/"
        assert (judged[i].host, judged[i].path) == ("www.example.org", f"/e{'ns'[i % 2]}/{i}")
        assert (judged[i].rule, judged[i].verdict) == (rule, "allow" if rule == "org/" else "block")
    assert (texts[40].text, texts[40].n_chars, judged[40].host, judged[40].path, judged[40].rule) == ("", 0, "", "", None)


def test_stages_on_unusual_tables(spark, odd_texts):
    """Nulls, empty texts, repeated rows and an empty table pass through every stage."""
    import corpus_pipeline

    rows = [(i, t, "en" if i % 3 else None, "s", len(t or "")) for i, t in [*odd_texts, odd_texts[11], odd_texts[11]]]
    for some in (rows, []):
        docs = spark.createDataFrame(some, "doc_id long, text string, lang string, source string, n_chars long")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, "")
            assert after.columns == docs.columns
            kept = after.collect()
            assert len(kept) <= len(some)
            docs = spark.createDataFrame(kept, docs.schema)
        ids = {r.doc_id for r in docs.collect()}
        assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()} == ids and bool(ids) == bool(some)
