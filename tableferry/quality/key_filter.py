"""A Bloom filter of a target's keys, stored as a table so that it scales beyond one machine.

It is a blocked filter (Putze, Sanders and Singler, 2007): all bits of a key fall in one block, and
each block is one row. Building the filter is therefore an aggregation, and probing it is a join.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.functions.hashing import key_fingerprint
from tableferry.functions.names import columns
from tableferry.operators.columns import cast_to_schema
from tableferry.storage import FileSystem, join_uri

# A key sets one bit in each of a block's eight 64-bit words. At 32 keys per block, which is two
# bytes per key, the false positive rate is about 0.1%.
WORD_COLUMNS = [f"word_{index}" for index in range(8)]
KEYS_PER_BLOCK = 32


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter stored at ``uri``. Rebuild it after keys are added to the target."""

    uri: str
    key_schema: StructType
    blocks: int

    @classmethod
    def build(
        cls, target_df: DataFrame, keys: Sequence[str], uri: str
    ) -> KeyBloomFilter:
        """Build a filter from the keys of ``target_df`` and write it to the new folder ``uri``."""
        keys_df = target_df.select(*columns(keys))
        distinct_count = keys_df.agg(
            F.approx_count_distinct(key_fingerprint(keys))
        ).first()[0]
        bloom_filter = cls(
            uri, keys_df.schema, max(1, math.ceil(distinct_count / KEYS_PER_BLOCK))
        )
        word_exprs = [
            F.bit_or(_bit_mask(index)).alias(word)
            for index, word in enumerate(WORD_COLUMNS)
        ]
        bloom_filter._locate(keys_df).groupBy("block").agg(*word_exprs).write.parquet(
            join_uri(uri, "")
        )
        header = {
            "key_schema": keys_df.schema.jsonValue(),
            "blocks": bloom_filter.blocks,
        }
        FileSystem(target_df.sparkSession, _header_uri(uri)).write_text(
            _header_uri(uri), json.dumps(header)
        )
        return bloom_filter

    @classmethod
    def open(cls, spark: SparkSession, uri: str) -> KeyBloomFilter:
        """Open an existing filter at ``uri``."""
        header = json.loads(
            FileSystem(spark, _header_uri(uri)).read_text(_header_uri(uri))
        )
        return cls(uri, StructType.fromJson(header["key_schema"]), header["blocks"])

    def probe(self, source_df: DataFrame) -> DataFrame:
        """Return each distinct source key with a ``source_rows`` count and ``certainly_new`` flag.

        A key in the filter is never flagged as new. The target itself is not read.
        """
        key_cols = columns(self.key_schema.names)
        source_keys_df = cast_to_schema(source_df.select(*key_cols), self.key_schema)
        key_counts_df = source_keys_df.groupBy(*key_cols).agg(
            F.count("*").alias("source_rows")
        )
        schema = ", ".join(f"{name} bigint" for name in ["block", *WORD_COLUMNS])
        blocks_df = source_df.sparkSession.read.schema(schema).parquet(
            join_uri(self.uri, "")
        )
        bit_checks = [
            F.col(word).bitwiseAND(_bit_mask(index)) != 0
            for index, word in enumerate(WORD_COLUMNS)
        ]
        might_contain = F.least(*bit_checks).eqNullSafe(True)
        joined_df = self._locate(key_counts_df).join(blocks_df, "block", "left")
        return joined_df.select(
            *key_cols, "source_rows", (~might_contain).alias("certainly_new")
        )

    def _locate(self, df: DataFrame) -> DataFrame:
        fingerprint = key_fingerprint(self.key_schema.names)
        block = F.pmod(fingerprint, F.lit(self.blocks))
        return df.withColumns({"block": block, "bit_choices": F.xxhash64(fingerprint)})


def _bit_mask(word_index: int) -> Column:
    """Return the mask for a key's bit in one word, selected by six bits of its second hash."""
    return F.expr(
        f"shiftleft(1L, int(shiftrightunsigned(bit_choices, {6 * word_index}) & 63))"
    )


def _header_uri(uri: str) -> str:
    return join_uri(uri, "_filter.json")
