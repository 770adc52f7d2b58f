"""Prepare text corpora for training language models: filter, deduplicate, mix, tokenise, pack.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. It must be deterministic, returning
the same rows on every read. Intermediate tables are written to the shared folder; pass a
``Scratch`` to clean them up before the application ends. Nothing else in the library depends on
this package.
"""

from tableferry.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tableferry.llm.language_id import (
    LanguageModel,
    identify_languages,
    keep_identified,
    train_language_model,
)
from tableferry.llm.mixing import mix_sources, plan_mix, repeating_weights
from tableferry.llm.neighbours import nearest_neighbours
from tableferry.llm.packing import Limits, pack_sequences
from tableferry.llm.secret_scan import scan_secrets
from tableferry.llm.simhash import drop_near_duplicates, find_near_duplicates
from tableferry.llm.substring_dedup import remove_repeated_words
from tableferry.llm.suffix_dedup import remove_repeated_bytes
from tableferry.llm.token_files import read_token_files, write_token_files
from tableferry.llm.tokenizer import Vocabulary

__all__ = [
    "LanguageModel",
    "Limits",
    "Vocabulary",
    "drop_exact_duplicates",
    "drop_near_duplicates",
    "find_exact_duplicates",
    "find_near_duplicates",
    "identify_languages",
    "keep_identified",
    "mix_sources",
    "nearest_neighbours",
    "pack_sequences",
    "plan_mix",
    "read_token_files",
    "remove_repeated_bytes",
    "remove_repeated_words",
    "repeating_weights",
    "scan_secrets",
    "train_language_model",
    "write_token_files",
]
