"""Operators for preparing a text corpus for language-model training.

| Module            | What it does                                                          |
| ----------------- | --------------------------------------------------------------------- |
| `url_filter`      | Allows or blocks URLs by nested host and path rules                   |
| `repeated_spans`  | Removes every long byte string that occurs more than once             |
| `decontamination` | Finds benchmark items inside documents                                |
| `quality`         | Trains a quality scorer on labelled documents                         |
| `near_duplicates` | Clusters near-duplicate documents by word shingle similarity          |
| `vector_search`   | Finds the exact nearest neighbours of each query vector               |
| `language_id`     | Identifies languages using per-language compression dictionaries      |
| `warc`            | Writes and reads dictionary-compressed web archives                   |
| `mixing`          | Resamples and shuffles documents to match target source weights       |
| `toxicity`        | Trains a toxicity scorer on noisy labels                              |
| `whitening`       | Projects embeddings onto their principal axes with unit variance      |
| `filter_audit`    | Counts what each cleaning filter removes under every filter ordering  |
| `secret_scan`     | Finds and masks passwords, keys and tokens                            |

Operators take and return DataFrames; `queries` applies each to the input tables. Documents need
an integer ``doc_id`` and a ``text``, either of which may be null or duplicated. Other columns pass
through, except that an output column overwrites an input column of the same name. Intermediate
results are written to ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
