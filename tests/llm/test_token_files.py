"""Token files: exact round trips of texts made up for the tests."""

import functools
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from featurepanel.llm import jobs, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL = os.path.join(FOLDER, "byte_bpe_50k.json")
ODD = [None, "", "!", "a<|endoftext|> b", "  two  blanks \n lines\n\n x", "it's we'll 'tis", "東京 タワー", "é́ ​ \x1c \x85 x", "word " * 5000, " lead", "tail "]


tokenizer = functools.cache(Tokenizer.from_file)


def whole(path, texts):
    with_ids = tokenizer(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [[*e.ids, 0] for e in with_ids]


@pytest.fixture(scope="module")
def encoder():
    with open(BYTE_LEVEL, encoding="utf-8") as file:
        return token_files.Encoder(file.read(), 0, most=200)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'!,.aBs1é　\x1c\xa0_"), st.characters(exclude_categories=["Cs"])), max_size=40), min_size=1, max_size=4))
def test_words_are_encoded_as_in_whole_texts(encoder, texts):
    ids, lengths = encoder.encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == whole(BYTE_LEVEL, texts)


def test_files_round_trip(spark, tmp_path):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choices(["some", "words,", "of", "42", "text."], k=rng.randint(0, 80))) for _ in range(200)]
    rows = [(i * 3, t, i) for i, t in enumerate(texts)] + [(None, "no id", 0), (6, "id again", 0)]
    rng.shuffle(rows)
    path = str(tmp_path / "tokens")
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    token_files.write_token_files(docs, path, BYTE_LEVEL, length=16, rows_per_batch=8)
    found = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found[:-1]]]).tolist()
    want = {(i, tuple(ids)) for (i, _, _), ids in zip(rows, whole(BYTE_LEVEL, [t for _, t, _ in rows]), strict=True)}
    assert {(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found} == want

    # The same tokens, sequence by sequence.
    stream = []
    for listed in token_files.token_files(spark, path).orderBy("part").collect():
        file = token_files.TokenFile(f"{path}/{listed.file}")
        assert len(file) == listed.sequences and listed.start == len(stream)
        for number in range(len(file)):
            ids, mask = file[number]
            assert len(ids) == len(mask) == 16
            stream += ids.to_numpy(zero_copy_only=True)[: mask.true_count].tolist()
        with pytest.raises(IndexError):
            file[len(file)]
    assert stream == [i for r in found for i in np.frombuffer(r.ids, "<u4").tolist()]


def test_other_tokenizers_and_empty_tables(spark, tmp_path):
    other = os.path.join(FOLDER, "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "Some  Words"), (2, "more")], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "words"), other, length=4)
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_documents(spark, str(tmp_path / "words")).collect()}
    assert [found[1], found[2]] == whole(other, ["Some  Words", "more"])
    token_files.write_token_files(docs.where("false"), str(tmp_path / "none"), other)
    assert token_files.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_document_tokens(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    start, want = 0, []
    for doc, ids in zip(docs, whole(BYTE_LEVEL, [d.text for d in docs]), strict=True):
        want.append((doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, jobs.document_tokens(spark, small).collect())) == want
