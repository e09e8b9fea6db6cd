"""Access to a corpus stored as Parquet tables, plus the models and settings shared by its queries and pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wattloom.llm.mixing import MixConfig, cyclic_weights
from wattloom.llm.packing import tokenize_and_chunk
from wattloom.llm.subwords import tokenizer_file
from wattloom.llm.training import is_held_out

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
MIX_CONFIG = MixConfig(cyclic_weights(1, 2, 3), budget=1.0, max_epochs=3)


@dataclass(frozen=True)
class Corpus:
    """Reads the tables under a root directory, each stored as `<name>.parquet`.

    `documents` has doc_id, text, lang, source and n_chars. `labels` has doc_id and quality for a subset of documents.
    `embeddings` has vec_id and embedding.
    """

    spark: SparkSession
    root: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def training(self, name: str) -> DataFrame:
        """Return the training split of a table, excluding held-out documents."""
        return self[name].filter(~is_held_out())


def chunk_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Chunk documents with the corpus tokenizer and add the CRC-32 of each chunk's token IDs as `ids_crc32`."""
    chunks = tokenize_and_chunk(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))
