"""Byte-pair encoding of whole texts through a table of distinct words, and decoding through a table of pieces.

Spark splits texts at ASCII white space. Within each batch every distinct word is encoded once, and its ids are
joined back to all of its positions. This equals encoding the whole text for vocabularies that drop white space
and never merge across it. Decoding looks every id up in the table of pieces.

Null and empty texts have no ids and decode to an empty text. Further columns pass through unchanged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words whose full encodings are held in memory together, and rows whose ids or texts are put together at once.
WORDS_AT_ONCE = 4096
ROWS_AT_ONCE = 512


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizers JSON file; by default VOCABULARY_FILE in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def _tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> Iterator[pa.Array]:
    """Ids of rows given as lists of words, ROWS_AT_ONCE rows at a time."""
    flat = words.flatten().dictionary_encode()
    sizes, pieces = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for first in range(0, len(flat.dictionary), WORDS_AT_ONCE):
        part = flat.dictionary.slice(first, WORDS_AT_ONCE).to_pylist()
        encoded = [e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        sizes.append(np.fromiter(map(len, encoded), dtype=np.int32, count=len(encoded)))
        pieces.append(np.fromiter(chain.from_iterable(encoded), dtype=np.int32))
    sizes, pieces = np.concatenate(sizes), np.concatenate(pieces)
    firsts = np.cumsum(sizes, dtype=np.int32) - sizes
    which = flat.indices.to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
    for first in range(0, len(words), ROWS_AT_ONCE):
        own_bounds = bounds[first : first + ROWS_AT_ONCE + 1]
        own = which[own_bounds[0] : own_bounds[-1]]
        lengths = sizes[own]
        ends = np.cumsum(lengths, dtype=np.int32)
        places = np.repeat(firsts[own] - ends + lengths, lengths)
        places += np.arange(len(places), dtype=np.int32)
        row_ends = np.concatenate([[0], ends])[own_bounds - own_bounds[0]]
        yield pa.ListArray.from_arrays(pa.array(row_ends, pa.int32()), pa.array(pieces[places], pa.int32()))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of each text, without special tokens of the sequence's ends."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark runs a task per core already; more threads would only take more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(shared.value)
        for words in batches:
            yield from _encode_words(words, tokenizer)
            # Give a batch back before the next one comes.
            del words
            pa.default_memory_pool().release_unused()

    return docs.withColumn(into, ids(F.split(F.coalesce(F.col(text), F.lit("")), "[ \t\r\n]+")))


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for: their pieces, joined by single spaces.

    The pieces are a literal array in the query plan, so that no second Python worker loads the vocabulary."""
    tokenizer = _tokenizer(vocabulary)
    pieces = F.from_json(F.lit(json.dumps([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])), "array<string>")
    return docs.withColumn(into, F.coalesce(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), " "), F.lit("")))


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    vocabulary = read_vocabulary(vocabulary_path)
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
