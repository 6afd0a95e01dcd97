"""collocate: collocation extraction from dated 2-gram corpora on Spark.

Word pairs that occur together more often than chance predicts are scored per decade by
normalized pointwise mutual information (NPMI) and reported when they meet an absolute or a
relative threshold. Every step is a DataFrame operator; see ``collocate.plans.job`` for the job.
"""
