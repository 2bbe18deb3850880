"""icurisk: Spark DataFrame operators for predicting ICU outcomes from clinical tables and notes.

Subpackages:

* ``functions``  - column expressions (ages, labels, encodings, tokenizers, repeatable draws)
* ``operators``  - DataFrame-to-DataFrame steps (cohorts, windows, TF-IDF, topics, SVM, ROC)
* ``sources``    - table readers with declared schemas, note-export parsing, writers
* ``plans``      - the experiments assembled from the operators, and jobs over a table folder
* ``streaming``  - Structured Streaming versions of note ingest, windowing and term counts
"""

__version__ = "0.1.0"
