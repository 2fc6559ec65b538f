"""casefile: patent prosecution histories to outcome models, on Spark.

The package turns three event tables (examiner letters, rejection grounds,
citations) into one feature row per application, draws exact stratified
splits and folds, encodes features, trains and compares MLlib classifiers,
and reports evaluation tables, all as DataFrame jobs.

Layout:
    sources/    declared schemas, readers and report writers
    functions/  column expressions shared by the operators
    operators/  DataFrame -> DataFrame building blocks (rollups, sampling,
                encoding, metrics, model training and selection)
    plans/      jobs that bind the operators to the patent tables; each takes
                (spark, data_dir) and returns a DataFrame
    streaming/  incremental maintenance of the application table and metrics
"""

__version__ = "0.1.0"
