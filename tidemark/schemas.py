"""Declared schemas of every input table and every table a job stores.

Readers always pass one of these, so no job depends on schema inference.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()

# Inputs
MAIL_RAW = _struct(("file", S), ("message", S))
BOOK_PAGES = _struct(("doc", S), ("page_no", IntegerType()), ("text", S))
PAGE_RANGES = _struct(("range_id", LongType()), ("doc", S), ("base", IntegerType()),
                      ("page_offset", IntegerType()), ("n", IntegerType()))
STOP_WORDS = _struct(("word", S), ("source", S))
GIVEN_NAMES = _struct(("name", S), ("gender", S))
WORD_LIST = _struct(("word", S))
VALENCE_WORDS = _struct(("word", S), ("valence", DoubleType()), ("kind", S))
PHASES = _struct(("phase", S), ("first_month", S), ("last_month", S))

INPUTS = {
    "mail_raw": MAIL_RAW,
    "thread_mail": MAIL_RAW,
    "book_pages": BOOK_PAGES,
    "page_ranges": PAGE_RANGES,
    "stop_words": STOP_WORDS,
    "given_names": GIVEN_NAMES,
    "word_list": WORD_LIST,
    "valence_words": VALENCE_WORDS,
    "phases": PHASES,
}

# Stored and derived tables
PARSED_MAIL = _struct(("file", S), ("sender_email", S), ("recipient_email", S),
                      ("date_raw", S), ("subject", S), ("body", S),
                      ("date_time", TimestampType()))
EMAILS = _struct(("file", S), ("sender", S), ("recipient", S),
                 ("date_time", TimestampType()), ("subject", S), ("body", S))
MONTH_BODIES = _struct(("file", S), ("month", S), ("sender", S), ("recipient", S),
                       ("body", S))
CLEAN_BY_YEAR = _struct(("file", S), ("date", DateType()), ("year", IntegerType()),
                        ("cleaned_body", S))
# Columns held in the files of a year-folder store of cleaned bodies.
CLEAN_STORE_FILES = _struct(("date", DateType()), ("file", S), ("cleaned_body", S))
TRENDS = _struct(("year", IntegerType()), ("rank", IntegerType()), ("month", S),
                 ("token", S), ("freq", LongType()), ("prev_freq", LongType()),
                 ("acceleration", LongType()))
KEYWORD_SENTENCES = _struct(("year", IntegerType()), ("month", S),
                            ("tokens", ArrayType(S)), ("token_count", IntegerType()),
                            ("sentence", S), ("sender", S), ("recipient", S),
                            ("sentiment", DoubleType()), ("file", S),
                            ("sentence_no", IntegerType()))
MONTH_TOKEN_COUNTS = _struct(("month", S), ("token", S), ("freq", LongType()))
EMAIL_STATE = _struct(("file", S), ("message", S), ("sender", S), ("recipient", S),
                      ("date_time", TimestampType()), ("subject", S), ("body", S),
                      ("month", S), ("bucket", IntegerType()), ("added", LongType()))
SENDER_SKETCHES = _struct(("token", S), ("senders", BinaryType()), ("month", S))
MONTH_KEYWORDS = _struct(("month", S), ("tokens", ArrayType(S)))
COUNT_LOG = _struct(("month", S), ("token", S), ("freq", LongType()), ("applied_batch", LongType()))
QUARANTINE = _struct(("file", S), ("reason", S), ("message", S))
DISTINCT_YEARS = _struct(("year", IntegerType()), ("in_range", BooleanType()),
                         ("emails", LongType()))
