import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseload.llm import fertility, pieces, queries, range_coder, token_files

ODD = [None, "", " ", "  two  spaces ", "line\n\nend\t", "ﬁ ½ é 日本語 🙂", "▁mark <s> </s> <0x0A>", "\x00", "a" * 5000,
       "word's WORD, word. don't <|endoftext|>x", "́combining ​wide　space \x1cseparator"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def codec():
    return pieces.PieceCodec(pieces.read_model(path("piece_bpe_32k.model")))


@pytest.fixture(scope="module")
def words():
    return token_files.WordTokenizer(pieces.read_model(path("word_bpe_49k.json")))


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(blacklist_categories=["Cs"]) | st.sampled_from(" \nabehtin.,▁"), max_size=60))
def test_pieces_equal_the_library(codec, text):
    ids = next(codec.encode(pa.array([text]))).tolist()
    assert ids == codec.library.encode(text)
    assert next(codec.decode(pa.array([ids], pa.list_(pa.int32())))) == codec.library.decode(ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(blacklist_categories=["Cs"]) | st.sampled_from(" \n\tabstT'09.,(_-\u0301\u0338é"),
                        max_size=60)))
def test_words_equal_the_library(words, texts):
    assert [ids.tolist() for ids in words.encode(pa.array(texts, pa.string()))] == [
        words.library.encode(text, add_special_tokens=False).ids for text in texts]


def test_piece_columns(spark):
    model = pieces.read_model(path("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame(list(enumerate(ODD * 2)), "id int, text string")
    rows = (docs.withColumn("ids", pieces.encode_pieces(F.col("text"), model))
            .withColumn("back", pieces.decode_pieces(F.col("ids"), model)).collect())
    assert [(r.ids, r.back) for r in rows] == [
        (library.encode(r.text or ""), library.decode(library.encode(r.text or ""))) for r in rows]
    assert docs.limit(0).select(pieces.encode_pieces(F.col("text"), model)).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=3000), st.integers(6, 12))
def test_range_coder_round_trip(numbers, bits):
    numbers = np.array(numbers, dtype=np.int64)
    table = range_coder.FrequencyTable(np.bincount(numbers, minlength=41), bits)
    assert range_coder.decode(range_coder.encode(numbers, table), table).tolist() == numbers.tolist()


def test_range_coder_starts_at_any_checkpoint_and_packs_tightly():
    numbers = np.minimum(np.random.default_rng(3).geometric(0.3, 700_000), 99)
    counts = np.bincount(numbers)
    table = range_coder.FrequencyTable(counts)
    block = range_coder.encode(numbers, table)
    size = range_coder.STEPS * block.lanes
    for k in range(-(-len(numbers) // size)):
        assert np.array_equal(range_coder.decode(block, table, k, 1), numbers[k * size:(k + 1) * size])
    share = counts[counts > 0] / len(numbers)
    assert len(block.stream) * 8 < 1.01 * len(numbers) * -(share * np.log2(share)).sum()


def test_token_file_round_trip(spark, tmp_path):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    texts = [*ODD, *(" ".join(random.Random(i).choices(["Lorem", "ipsum,", "dolor.", "3.5", "(sit)."], k=i))
                     for i in range(300))]
    docs = spark.createDataFrame([(7 * i % len(texts), t, "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, ids string")
    with open(path("word_bpe_49k.json"), "rb") as file:
        token_files.write_token_file(docs, str(tmp_path / "file"), file.read(), 2)
    at = 0
    by_id = {r.doc_id: r for r in token_files.read_token_file(spark, str(tmp_path / "file")).collect()}
    assert len(by_id) == len(texts)
    for doc_id, text in sorted((7 * i % len(texts), t) for i, t in enumerate(texts)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        row = by_id[doc_id]
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_damaged_block_is_refused(spark, tmp_path):
    with open(path("word_bpe_49k.json"), "rb") as file:
        vocabulary = file.read()
    token_files.write_token_file(spark.createDataFrame([(1, "some words")], "doc_id bigint, text string"),
                                 str(tmp_path / "whole"), vocabulary, 2)
    # The checksum is deliberately corrupted for this test.
    (spark.read.parquet(str(tmp_path / "whole/blocks")).withColumn("checksum", F.col("checksum") + 1)
     .write.parquet(str(tmp_path / "bad/blocks")))
    spark.read.parquet(str(tmp_path / "whole/frequencies")).write.parquet(str(tmp_path / "bad/frequencies"))
    with pytest.raises(Exception, match="checksum"):
        token_files.read_token_file(spark, str(tmp_path / "bad")).collect()


def test_empty_token_file(spark, tmp_path):
    with open(path("word_bpe_49k.json"), "rb") as file:
        token_files.write_token_file(spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path / "none"),
                                     file.read(), 2)
    assert token_files.read_token_file(spark, str(tmp_path / "none")).count() == 0


def test_copies_do_not_shape_the_bands(spark):
    draw = random.Random(6)
    common = ("the of and to in is that for it was on are as with his they at be this from have or by one had not but what "
              "all were when we there can an your which their said if do will each about how up out them then she many "
              "some so these would other into has more her two like him see time could no make than first been its").split()

    def clean(count):
        return " ".join(draw.choices(common, k=count))

    # Noise made up for this test.
    def noise(count):
        return " ".join("".join(draw.choices("qxzjkv#%&0123456789", k=7)) for _ in range(count))

    texts = [("clean", clean(draw.randint(150, 220))) for _ in range(60)]
    texts += [("clean", clean(160))] * 200 + [("noise", noise(20))] * 200 + [("noise", noise(3000)), ("clean", clean(3000)),
                                                                          ("clean", clean(24))]
    docs = spark.createDataFrame([(kind, "en", text) for kind, text in texts], "kind string, lang string, text string")
    found = fertility.judge_fertility(docs, pieces.read_model(path("piece_bpe_32k.model"))).collect()
    assert {(r.kind, r.kept) for r in found} == {("clean", True), ("noise", False)}


def test_piece_digests_equal_those_of_the_library(spark, tmp_path):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " ", "one two", "one two", "é ▁ \n\ttabs\x00", "数学 and 🙂🙂", "word " * 250_000]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(3, "again", None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, found string, ids int").write.parquet(str(tmp_path / "documents.parquet"))

    def row(doc_id, text, *_):
        ids = library.encode(text or "")
        return (doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(library.decode(ids).encode()).hexdigest())

    found = queries.document_pieces(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(row(*r) for r in rows)
