"""Small document tables with odd rows, made up for the tests."""

from pyspark.sql import functions as F

LONG_WORD = "x" * 50_000
TEXTS = [
    None, "", " \n\t ", "one", "Two  words", "Ünïcode  ça va  “quoted” line ́mark",
    "the quick brown fox jumps over the lazy dog and runs far away from here " * 3,
    "tabs\tand\nlines \n\n  and   runs  of   spaces  ", LONG_WORD, f"before {LONG_WORD} after it",
    "it's they'll 123 4567 !!! ??? <|endoftext|> after", "emoji 👩‍👩‍👧 and 漢字かな交じり文 mixed", "\x1c\x1d control \x85 chars",
]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first_id=0):
    rows = [(first_id + i, t, "en" if i % 3 else None, f"src{i % 4}" if i % 5 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def odd_documents(spark):
    """All texts above, one row twice, and columns with names that results also use."""
    docs = documents(spark, TEXTS)
    docs = docs.unionAll(docs.where("doc_id = 6"))
    return docs.withColumns({c: F.lit("mine") for c in ("n_words", "ids", "component_id", "fingerprint", "toxicity", "replaced", "attempts", "spans", "document", "kind")})
