"""corpuslens: text mining and image classification as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - reading the input tables with declared schemas and normalising
                  word lists, lexicons and page extracts.
* ``functions`` - column expressions (tokenizer pattern, alphabet tests, array
                  helpers) and the small per-row decoders used inside tasks.
* ``operators`` - DataFrame -> DataFrame building blocks (tokens, counts, themes,
                  collocations, sections, topics, metrics, images, classifiers).
* ``plans``     - end-to-end jobs that read a folder of tables and return (and
                  sometimes write) their results.
* ``streaming`` - Structured Streaming versions of the page ingest and word counts.
"""

__version__ = "0.1.0"
