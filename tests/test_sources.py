"""Types of database extracts and CSV lists."""

import datetime as dt

from callscope import schemas
from callscope.sources.jdbc import typed
from callscope.sources.tables import read_csv_table


def test_database_columns_get_the_declared_types(spark):
    at = dt.datetime(2024, 3, 1, 9)
    queue = spark.createDataFrame(
        [("7", 55, None, "X", at, 600, 1, 2**40, None, "12", 3.9, "SIP/1")],
        "callid string, caller_id int, transfer string, status string, timestamp timestamp_ntz, queue int, "
        "position long, original_position long, key_pressed string, holdtime string, duration double, agente string")
    got = typed(queue.withColumnRenamed("queue", "QUEUE"), schemas.QUEUE_CALLS)
    assert [(f.name.lower(), f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in schemas.QUEUE_CALLS]
    assert tuple(got.first()) == ("7", "55", None, "X", at, "600", 1, None, None, 12, 3, "SIP/1")


def test_offsets_stay_text_until_the_import(spark):
    rows = spark.createDataFrame([("5", "c", "A", "1.5", "abc", "hi"), ("x", "c", "A", None, "", None)],
                                 "id string, uniqueid string, speaker string, start string, end string, text string")
    got = typed(rows, schemas.SEGMENTS)
    assert [tuple(r) for r in got.collect()] == [(5, "c", "A", "1.5", "abc", "hi"), (None, "c", "A", None, "", None)]
    numbers = spark.createDataFrame([(1, 2)], "start int, end int")
    numbers = typed(rows.drop("start", "end").crossJoin(numbers), schemas.SEGMENTS)
    assert dict(numbers.dtypes)["start"] == "double"


def test_csv_list_keeps_values_as_written(spark, tmp_path):
    (tmp_path / "analysts.csv").write_text('id,name,team,extension\n7,"Ana ""Z"", \nSilva ",700,\n8,Rui ,,12\n')
    got = read_csv_table(spark, str(tmp_path / "analysts.csv"), "analysts").orderBy("id").collect()
    assert [tuple(r) for r in got] == [(7, 'Ana "Z", \nSilva ', "700", None), (8, "Rui ", None, "12")]
