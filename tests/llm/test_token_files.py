import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitrep.llm.token_files import token_digests, write_token_files
from tests.llm.rows import docs_frame

ROWS = [(5, "Hello  World, it's 42!\n\tNaïve étude\x0bok"), (1, None), (2, ""), (9, "a\x1cb c ́x Σας"),
        (3, "long words " * 60_000), (7, "same"), (7, "same"), (None, "no id"), (8, "  😀 中文 "), (4, "y" * 5000)]


#: Made up for the test: texts that hold the vocabulary's added tokens.
ADDED = [(1, "<|endoftext|>"), (2, "plain Words, before"), (3, "One word<|endoftext|>, more."), (4, "<|startoftext|>Hello <|ENDOFTEXT|> you"),
         (5, "x <|startoftext|> y <|endoftext|>"), (6, "plain words, after")]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("rows", [ROWS, ADDED])
def test_ids_equal_the_tokenizer_on_whole_texts(spark, tmp_path, vocabulary, rows):
    write_token_files(docs_frame(spark, rows), f"{tmp_path}/ids", vocabulary, end_id=1)
    found = [tuple(r) for r in token_digests(spark, f"{tmp_path}/ids").orderBy("start").collect()]
    tokenizer, wanted, start = Tokenizer.from_file(vocabulary), [], 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        wanted.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == wanted


def test_reader_finds_one_document(spark, tmp_path, vocabulary):
    write_token_files(docs_frame(spark, [(i, f"word {i}") for i in range(500)]), f"{tmp_path}/ids", vocabulary, 1)
    one = spark.read.orc(f"{tmp_path}/ids").where(F.col("doc_id") == 321)
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,321)]" in one._jdf.queryExecution().toString()
    assert one.count() == 1


def test_empty_table(spark, tmp_path, vocabulary):
    write_token_files(docs_frame(spark, []), f"{tmp_path}/ids", vocabulary, 1)
    assert token_digests(spark, f"{tmp_path}/ids").count() == 0
