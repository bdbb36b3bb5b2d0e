"""Text corpus preprocessing for language model training.

| Module | Purpose |
| --- | --- |
| `warc` | Read and write WARC web archives |
| `pii` | Detect and redact PII, including obfuscated forms |
| `toxicity` | Train and apply a toxicity classifier that avoids identity-term bias |
| `exact_dedup`, `jaccard_join` | Find exact and near-duplicate documents |
| `line_dedup`, `substring_dedup` | Deduplicate line spans and substrings, keeping the first |
| `decontamination` | Detect benchmark contamination in the corpus |
| `mixing`, `sharding` | Weight the sources and split the result into balanced shards |

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Other columns are
ignored unless documented as passed through. `queries` applies each operator to a data directory.
"""
