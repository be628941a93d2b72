"""The operators applied to whole tables, with digests of what they return.

Each function takes the session and a data folder with one Parquet table per name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read_table
from courtside.llm.exact_duplicates import mark_copies, single_spaced
from courtside.llm.repeated_passages import cut_repeats
from courtside.llm.token_files import read_token_files, word_encoder, write_token_files
from courtside.llm.url_reputation import judge_urls
from courtside.session import run_folder

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]
END_ID = 1


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept out of training; a third are, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rules and else by how often they block the host's other pages."""
    judged = judge_urls(read_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats passages of 100 bytes from before, and what is left of it."""
    docs = cut_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from the files written.

    The tokenizer's folder is taken from TOKENIZER_DIR.
    """
    folder = run_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, sf_dir, "documents"), folder, tokenizer, END_ID, encoder=word_encoder)
    return read_token_files(spark, folder, with_ids=False)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents whose texts are equal but for white space, and the one kept of each group."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    marked = mark_copies(docs.withColumn("text_sha256", F.sha2(single_spaced("text"), 256)))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
