"""gavel: rate language-model training examples in bulk with a judge model, on Spark.

The library reads instruction, chat, roleplay, code-change and turn-per-row example tables,
gives every example a stable position and id, builds rubric-based judge prompts with built-in
Spark expressions, sends the prompts to a judge model inside one Arrow-batched Python stage,
reads a score out of every reply and appends the outcomes to an append-only rating store, so
that an interrupted run resumes where it stopped.

Subpackages:

* ``sources``   - fixed-schema readers for the example tables (a folder, a catalog database,
  or raw JSON Lines / CSV / Parquet dataset files) and the rating store.
* ``functions`` - Column builders: request merge, transcripts, senders, score extraction,
  rubrics, model prompt templates, keys.
* ``operators`` - DataFrame -> DataFrame steps: positions and ids, record conversion and
  validation, prompt building, generation, outcome classification, store reports.
* ``judges``    - the judge backend interface and adapters for inference engines.
* ``plans``     - whole jobs: rate a scope, resume, chunked commits, retry rounds, and the
  table-folder queries.
* ``streaming`` - Structured Streaming jobs over arriving example files and the store.
"""

__version__ = "0.1.0"
