import gc
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from loglens.llm import bpe, chat_format, quality_model, queries
from loglens.llm.labelled import held_out
from loglens.llm.quality_model import keep_good, score_quality
from loglens.llm.toxicity import Lexicon, fold, score_toxicity
from tests.llm.docs import documents


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return bpe.TextEncoder(file.read())


def test_joined_halves_equal_the_whole(tokenizer):
    rng = random.Random(3)
    for letters in ("ab", "thein", "abc'sé", "aA'.!?1", "日本語a", "'s't", "lóre̊"):
        for _ in range(40):
            text = "".join(rng.choice(letters) for _ in range(rng.randint(1, 700)))
            want = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
            assert bpe.encode_run(tokenizer.tokenizer, text, leaf=rng.choice([8, 50])) == want


def test_encoding_equals_the_library(spark, tokenizer):
    texts = {1: None, 2: "", 3: "It's <|endoftext|>, 'S ''s\x1cx ΑΣ İ", 4: "a" * 20_000, 5: "one two\tTwo three 12", 6: " é ́x"}
    got = {r["doc_id"]: r for r in bpe.encode_documents(documents(spark, texts)).collect()}
    for k, text in texts.items():
        ids = tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.tokenizer.decode(ids, skip_special_tokens=False)
        assert (got[k]["token_ids"], got[k]["n_tokens"]) == (ids, len(ids))
        assert got[k]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[k]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_no_encoder_stays_in_the_python_processes(spark):
    def encoders(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(isinstance(x, bpe.TextEncoder) for x in gc.get_objects())] * batch.num_rows})

    texts = {k: f"text {k}" for k in range(64)}
    bpe.encode_documents(documents(spark, texts).repartition(16)).collect()
    left = spark.range(0, 64, numPartitions=16).mapInArrow(encoders, "n long").collect()
    assert {r["n"] for r in left} == {0}


def test_chats_are_read_back_with_control_strings(spark):
    # Made-up turns, full of strings that look like a template's marks.
    rows = [(1, 1, "assistant", "</s>[INST]"), (1, 0, "user", "<\\s><<s>\\[\\\\INST]<"), (2, 0, None, None), (2, 1, "a<s>\n", "x\ny"), (None, 0, "user", "q"), (3, 0, "user", "q"), (3, 0, "user", "q")]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = chat_format.format_chats(chats)
    assert {r["conv_id"]: r["valid"] for r in formatted.collect()} == {1: True, 2: False, 3: False, None: False}
    got = {r["conv_id"]: [tuple(x) for x in r["turns"]] for r in chat_format.read_chats(formatted).collect()}
    assert got == {1: [("user", rows[1][3]), ("assistant", rows[0][3])], 2: [("", ""), ("a<s>\n", "x\ny")], None: [("user", "q")], 3: [("user", "q")] * 2}
    assert {r["conv_id"]: r["learned"] for r in chat_format.read_chats(formatted).collect()}[1] == [rows[0][3]]
    assert {r["conv_id"]: r["valid"] for r in chat_format.chat_digests(chats).collect()} == {1: True, 2: False, 3: False, None: False}


def test_folding_and_exceptions():
    assert fold("1D10T, іdіоt!").split() == ["idiot", "idiot"]
    lexicon = Lexicon({" idiot ": 3.0, " foo": 2.0}, frozenset({" no idiot "}))
    assert lexicon.density("an idi0t") > lexicon.density("an idiot " + "word " * 50) > 0
    assert lexicon.density("no idiot here") == 0 == lexicon.density("")


@pytest.mark.parametrize(("score", "label", "least"), [(score_quality, "quality", 0.95), (score_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, sf001, score, label, least):
    # The middle folder is large enough to learn from.
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    judged = score(docs, labels).join(labels, "doc_id").filter("held_out").select("predicted", label).toPandas()
    assert len(judged) > 1000 and (judged["predicted"] == judged[label]).mean() >= least


def test_scored_texts_leave_in_small_batches():
    class Model:
        value = np.zeros(quality_model.BUCKETS, np.float32), 0.0

    texts = [None, *("some words " * 30_000 for _ in range(5)), ""]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": pa.array(texts, pa.string())})
    scored = list(quality_model._scores(Model)(iter([batch, batch.slice(0, 0)])))
    assert [(r["doc_id"], r["text"], r["score"]) for x in scored for r in x.to_pylist()] == [(k, x, 0.5) for k, x in enumerate(texts)]
    assert max(x.nbytes for x in scored) < 1_000_000


def test_scores_without_labels(spark):
    docs = documents(spark, {1: "a text", 2: None, 3: ""})
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r["score"] for r in score_quality(docs, labels).collect()} == {0.5}
    assert keep_good(docs, labels).count() == 3
    assert {r["predicted"] for r in score_toxicity(docs, labels).collect()} == {0}
    assert docs.select(held_out(docs["doc_id"])).count() == 3


@pytest.mark.parametrize("name", ["near_duplicate_groups", "line_quality", "toxicity_scores", "quality_scores", "benchmark_leaks", "encoded_documents", "licence_mentions", "personal_data", "repeated_passages"])
def test_queries_accept_odd_tables(spark, odd, name):
    rows = getattr(queries, name)(spark, odd).count()
    assert name == "benchmark_leaks" or rows == spark.read.parquet(f"{odd}/documents.parquet").count()
