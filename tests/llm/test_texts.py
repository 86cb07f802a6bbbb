"""Tokenising, packing, scoring, language and quality of texts."""

import collections
import math
import os
import random
import re
import time

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from panelworks.llm import chunks, language_id, language_model, packing, piece_encoding, quality_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_codec_equals_the_library_on_random_texts():
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as model:
        codec = piece_encoding.PieceCodec(model.read())
    rng = random.Random(3)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(300, 32000)]
    for n in range(20000):
        parts = pieces if n % 2 else list("ab the in er 12 ▁  \n\té中\U0001f600²<0x0A></s>ing.,THE")
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        ids = library.encode(text)
        assert codec.encode(text).tolist() == ids
        assert codec.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_encoded_and_decoded_documents(documents, odd_texts):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    found = piece_encoding.decode_texts(piece_encoding.encode_texts(documents(odd_texts))).collect()
    texts = dict(odd_texts)
    assert len(found) == len(texts)
    for row in found:
        assert row.ids == [*library.encode(texts[row.doc_id] or ""), library.eos_id()]
        assert row.text == (texts[row.doc_id] or "")


@pytest.mark.parametrize("limits", [packing.Limits(64), packing.Limits(64, segments=3), packing.Limits(64, loss_tokens=20)])
def test_packed_pieces_cover_every_id_within_the_limits(documents, odd_texts, limits):
    coder = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    docs = documents(odd_texts).withColumn("prompt", F.when(F.col("doc_id") % 2 == 0, "What is next?"))
    pieces = packing.pack_examples(docs, limits=limits, prompt="prompt").toPandas().sort_values(["doc_id", "start"])
    asked = coder.encode("What is next?").ids
    free = {i: len(asked) if i % 2 == 0 else 0 for i, _ in odd_texts}
    for i, text in odd_texts:
        own = pieces[pieces.doc_id == i]
        ids = (asked if i % 2 == 0 else []) + coder.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(own.ids), np.uint32).tolist() == ids
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        end = sequence.start + sequence.length
        loss = (end - np.maximum(sequence.start, sequence.doc_id.map(free))).clip(lower=0).sum()
        assert sequence.length.sum() <= limits.tokens and len(sequence) <= limits.segments and loss <= limits.loss_tokens
        if limits == packing.Limits(64):
            assert sequence.length.sum().bit_count() == 1


def test_special_token_in_texts_and_prompts(documents):
    # Made-up texts that contain the name of the vocabulary's special token.
    texts = ["<|endoftext|>", "one<|endoftext|> two", "<|endoftext|><|endoftext|>\n", "<|endoftext| >", " <|ENDOFTEXT|>"]
    coder = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    docs = documents(list(enumerate(texts))).withColumn("prompt", F.col("text"))
    pieces = packing.pack_examples(docs, prompt="prompt").toPandas().sort_values(["doc_id", "start"])
    for i, text in enumerate(texts):
        ids = coder.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(b"".join(pieces[pieces.doc_id == i].ids), np.uint32).tolist() == [*ids, *ids, 1]


def test_very_long_white_space_and_words(documents):
    coder = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = ["a" + " " * 2_000_000 + "b c", "\n" * 1_500_000, "x\u3000" + "\t \n" * 20_000 + "'s y", " " * 9_999 + "z", "ab" * 1_000_000, "-" * 1_000_000]
    docs = documents(list(enumerate(texts))).withColumn("prompt", F.lit("a column of another meaning"))
    pieces = packing.pack_examples(docs).toPandas().sort_values(["doc_id", "start"])
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(pieces[pieces.doc_id == i].ids), np.uint32)
        assert np.array_equal(ids, [*coder.encode(text, add_special_tokens=False).ids, 1])


def test_waiting_examples_hold_only_their_own_ids():
    packer = packing.Packer(packing.Limits(), 0)
    for i in range(50):
        packer.add(packing.Example(i, np.ones(100_001, np.uint32), 0, 0, 100_001))
    assert sum((x.ids if x.ids.base is None else x.ids.base).nbytes for x in packer.waiting) < 50 * 2048 * 4


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_plain_backoff(documents, odd_texts, order):
    texts = {i: WORD.findall(text or "") for i, text in odd_texts}
    counts = collections.Counter(
        tuple(w[j : j + n]) for w in texts.values() for n in range(1, order + 1) for j in range(len(w) - n + 1)
    )
    total = sum(map(len, texts.values()))

    def score(words, i, n):
        gram = tuple(words[i - n + 1 : i + 1])
        if n == 1:
            return math.log(counts[gram] / total)
        return math.log(counts[gram] / counts[gram[:-1]]) if counts[gram] >= 2 else math.log(0.4) + score(words, i, n - 1)

    for row in language_model.score_documents(documents(odd_texts), order).collect():
        words = texts.pop(row.doc_id)
        expected = sum(score(words, i, min(order, i + 1)) for i in range(len(words)))
        assert row.n_words == len(words) and row.log_score == pytest.approx(expected)
        assert row.mean_score == (pytest.approx(expected / len(words)) if words else None)
    assert not texts


def test_scores_use_two_words_of_context(documents):
    # Elsewhere "a b" is followed by "d" only, and "x b" by "e".
    rows = [(i, ("a b d", "x b e")[i % 2]) for i in range(20)] + [(20, "a b e")]
    found = {r.doc_id: r.log_score for r in language_model.score_documents(documents(rows)).collect()}
    assert found[20] < found[1] - 0.5


def test_scores_of_repeated_rows_and_empty_tables(documents):
    assert language_model.score_documents(documents([])).count() == 0
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "a b"), (3, None)]
    found = {r.doc_id: r for r in language_model.score_documents(documents(rows)).collect()}
    assert {i: r.n_words for i, r in found.items()} == {1: 6, 2: 3, 3: 0}
    assert found[1].log_score == pytest.approx(2 * found[2].log_score) == pytest.approx(2 * math.log(1 / 3))


def test_rare_and_very_long_words_score_like_others(documents, monkeypatch):
    rows = [(i, f"{'y' * 500} a b {i % 3} a {'x' * 200_000} b") for i in range(9)]
    expected = {r.doc_id: r.log_score for r in language_model.score_documents(documents(rows)).collect()}
    monkeypatch.setattr(language_model, "FREQUENT", 0.2)  # all but "a" and "b" are joined in the shuffle
    found = {r.doc_id: r.log_score for r in language_model.score_documents(documents(rows)).collect()}
    assert found == pytest.approx(expected)


def test_scoring_in_passes_leaves_no_shuffle_of_all_ngrams(spark, documents, monkeypatch):
    """Scores are the same in one pass and in several, and the n-grams sent lie on disk for one pass only."""
    rng = random.Random(5)
    rows = documents([(i, " ".join(f"w{rng.randrange(20_000)}" for _ in range(3000))) for i in range(80)]).cache()
    rows.count()
    monkeypatch.setattr(language_model, "chunk_texts", lambda docs: chunks.chunk_texts(docs, 200_000))
    folders = [str(x) for x in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()]

    def shuffled():
        files = (os.path.join(at, name) for folder in folders for at, _, names in os.walk(folder) for name in names)
        return sum(os.path.getsize(x) for x in files if os.path.basename(x).startswith("shuffle_"))

    before = shuffled()
    found = {r.doc_id: r.log_score for r in language_model.score_documents(rows).collect()}
    for _ in range(50):  # files are removed in the background
        if (left := shuffled() - before) < 1_000_000:
            break
        time.sleep(0.2)
    assert left < 1_000_000
    monkeypatch.setattr(language_model, "PASSES", 1)
    assert {r.doc_id: r.log_score for r in language_model.score_documents(rows).collect()} == pytest.approx(found)


def test_languages_of_held_out_documents(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 0
    model = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95


def test_languages_of_odd_texts(documents, odd_texts):
    model = language_id.learn_languages(documents(odd_texts))
    found = {r.doc_id: r for r in language_id.identify_languages(documents(odd_texts), model).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {5, 6, 7, 18}
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.learn_languages(documents([]))
    assert {r.lang_pred for r in language_id.identify_languages(documents(odd_texts), nothing).collect()} == {"und"}


def test_ledger_measures_policies_and_ablations(documents, odd_texts):
    rows = odd_texts + [(20, "a b c d e f g h i\n" * 4 + "\n \nx"), (21, "SHOUT IT NOW! " * 9), (22, "w### " * 30)]
    ledger = quality_ledger.quality_ledger(documents(rows))
    found = {r.doc_id: r for r in ledger.withColumn("kept", quality_ledger.passes(2)).collect()}
    for i, text in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[j : j + 8]) for j in range(len(words) - 7)]
        n = collections.Counter(windows)
        repeated = {k for j, w in enumerate(windows) if n[w] > 1 for k in range(j, j + 8)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
    assert [found[i].kept for i in (1, 5, 20, 21, 22)] == [True, False, False, False, False]
    bits = {rule: 1 << i for i, rule in enumerate(quality_ledger.RULES)}
    for row in quality_ledger.ablations(ledger, 2).collect():
        assert row.n_failed == sum(bool(r.failures & bits[row.rule]) for r in found.values())
        assert row.n_only == sum(r.failures == bits[row.rule] for r in found.values())
