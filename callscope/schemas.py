"""Explicit schemas of every source and warehouse table.

Sources are never read with schema inference: the schema below is what
the telephony extract must provide.  Warehouse schemas describe what the
stages write.  ``STRING_LIMITS`` holds the maximum lengths, in characters,
that staging enforces on text columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

SEGMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("uniqueid", T.StringType()),
    T.StructField("speaker", T.StringType()),
    T.StructField("start", T.DoubleType()),
    T.StructField("end", T.DoubleType()),
    T.StructField("text", T.StringType()),
])

QUEUE_CALLS = T.StructType([
    T.StructField("callid", T.StringType()),
    T.StructField("caller_id", T.StringType()),
    T.StructField("transfer", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("queue", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("original_position", T.IntegerType()),
    T.StructField("key_pressed", T.StringType()),
    T.StructField("holdtime", T.IntegerType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("agente", T.StringType()),
])

MODEL_REPLIES = T.StructType([
    T.StructField("callid", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("response_json", T.StringType()),
    T.StructField("error", T.StringType()),
])

ANSWER_COLUMNS = (
    "descricao_problema",
    "descricao_solucao",
    "tipo_problema",
    "tempo_gasto_etapas",
    "sugestao_feedback",
    "problema_resolvido",
)

CALL_ANALYSES = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("callid", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ANSWER_COLUMNS]
)

ANALYSTS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("extension", T.StringType()),
])

TEAMS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("team", T.StringType()),
])

SOURCES = {
    "segments": SEGMENTS,
    "queue_calls": QUEUE_CALLS,
    "model_replies": MODEL_REPLIES,
    "call_analyses": CALL_ANALYSES,
    "analysts": ANALYSTS,
    "teams": TEAMS,
}

# Web pages and the addresses that must not be used, a host with or without a path.
PAGES = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType())])
BLOCKED_URLS = T.StructType([T.StructField("id", T.LongType()), T.StructField("url", T.StringType())])
WEB_SOURCES = {"pages": PAGES, "blocked_urls": BLOCKED_URLS}

# The nine attributes that identify one assembled call row.
CALL_KEYS = (
    "callid", "caller_id", "transfer", "status", "date",
    "queue", "holdtime", "duration", "agente",
)

STAGED_SEGMENTS = T.StructType([
    T.StructField("segment_id", T.LongType()),
    T.StructField("callid", T.StringType()),
    T.StructField("caller_id", T.StringType()),
    T.StructField("transfer", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("queue", T.StringType()),
    T.StructField("holdtime", T.IntegerType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("agente", T.StringType()),
    T.StructField("speaker", T.StringType()),
    T.StructField("start_time", T.IntegerType()),
    T.StructField("end_time", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

REJECTED_SEGMENTS = T.StructType(
    list(STAGED_SEGMENTS.fields[:5])
    + [T.StructField("timestamp", T.TimestampNTZType())]
    + list(STAGED_SEGMENTS.fields[5:10])
    + [
        T.StructField("speaker", T.StringType()),
        T.StructField("start", T.DoubleType()),
        T.StructField("end", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)

# Every validated row of an import in one layout: the staged columns, the
# queue time and source offsets, the failing columns, and whether the row is
# valid.  The staged and quarantined rows are its valid and invalid parts.
IMPORTED_SEGMENTS = T.StructType(
    list(STAGED_SEGMENTS.fields[:5])
    + [T.StructField("timestamp", T.TimestampNTZType())]
    + list(STAGED_SEGMENTS.fields[5:11])
    + [
        T.StructField("start", T.DoubleType()),
        T.StructField("end", T.DoubleType()),
        T.StructField("start_time", T.IntegerType()),
        T.StructField("end_time", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("valid", T.BooleanType()),
    ]
)

CALLS = T.StructType(
    [T.StructField("id", T.StringType())]
    + [f for f in STAGED_SEGMENTS.fields if f.name in CALL_KEYS]
    + [
        T.StructField("start_time", T.IntegerType()),
        T.StructField("end_time", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

RESPONSES = T.StructType([
    T.StructField("callid", T.StringType()),
    T.StructField("response_text", T.StringType()),
])

UNPARSED_REPLIES = T.StructType([
    T.StructField("callid", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("missing", T.StringType()),
])

# Calls of callers who asked to be forgotten.  Only the call id is kept, to know them again.
FORGOTTEN_CALLS = T.StructType([T.StructField("callid", T.StringType())])

RAW_SEGMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("uniqueid", T.StringType()),
    T.StructField("speaker", T.StringType()),
    T.StructField("start", T.DoubleType()),
    T.StructField("end_time", T.DoubleType()),
    T.StructField("text", T.StringType()),
])

# Rows staged by the continuous import carry the micro-batch that wrote them.
# The continuous import splits its days by a hash of the call id, the bucket.
_BUCKET, _BATCH = T.StructField("bucket", T.IntegerType()), T.StructField("batch_id", T.LongType())
STAGED_STREAM = T.StructType([*STAGED_SEGMENTS.fields, _BUCKET, _BATCH])
REJECTED_STREAM = T.StructType([*REJECTED_SEGMENTS.fields, _BATCH])
CALLS_STREAM = T.StructType([*CALLS.fields, _BUCKET])

# Waiting times of one queue on one day, as a quantile sketch.
HOLD_TIMES = T.StructType([
    T.StructField("queue", T.StringType()),
    T.StructField("calls", T.LongType()),
    T.StructField("sketch", T.BinaryType()),
    T.StructField("date", T.DateType()),
])

# The search index: how often each call says a word, and a hash of every
# utterance that was counted.  ``load`` numbers the additions; ``bucket`` parts the words.
_LOAD = T.StructField("load", T.IntegerType())
INDEX_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("uniqueid", T.StringType()),
    T.StructField("times", T.LongType()),
    _LOAD,
    _BUCKET,
])
INDEX_UTTERANCES = T.StructType([
    T.StructField("uniqueid", T.StringType()),
    T.StructField("row_hash", T.LongType()),
    T.StructField("words", T.LongType()),
    _LOAD,
])

# Maximum length, in characters, of each staged text column.
STRING_LIMITS = {
    "callid": 32,
    "caller_id": 30,
    "transfer": 30,
    "status": 30,
    "queue": 25,
    "agente": 30,
    "speaker": 1,
}

# Staged columns that may not be NULL.
REQUIRED = ("callid", "caller_id", "status", "date", "queue", "duration")

# Order in which a rejected row lists its failing columns.
CHECK_ORDER = (
    "callid", "caller_id", "transfer", "status", "date", "queue",
    "holdtime", "duration", "agente", "speaker", "start_time", "end_time",
)
