"""Tables stored as folders of part files, columns of the wrong type, and whose stream a table belongs to."""

import pytest
from pyspark.sql import functions as F

from keyflow.operators.orders import flatten_orders
from keyflow.sinks.tables import TableGuardError, append_table, create_table, table_detail_row
from keyflow.storage import new_workspace


@pytest.mark.parametrize("columns", ["id double, v string", "id bigint, v bigint", "id bigint", "id bigint, v string, w int"])
def test_append_refuses_other_columns(spark, columns):
    name = new_workspace(spark, "t").table("typed")
    create_table(spark.createDataFrame([(1, "a")], "id bigint, v string"), name)
    with pytest.raises(TableGuardError):
        append_table(spark.createDataFrame([], columns), name)
    append_table(spark.createDataFrame([("b", 2)], "v string, id bigint"), name)
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, "a"), (2, "b")]


def test_detail_of_a_table_below_a_folder_with_a_space(spark, tmp_path):
    name = new_workspace(spark, "t").table("spaced")
    spark.range(3).write.option("path", str(tmp_path / "a folder")).saveAsTable(name)
    assert table_detail_row(spark, name)["numFiles"] >= 1


def test_text_that_is_not_json_has_no_items(spark):
    # Message bodies made up for the test.
    bodies = ["{'order_id': 1, 'line_items': [{'order_item_id': 2}]}", '{"order_id": NaN, "line_items": [{"order_item_id": 2}]}']
    messages = spark.createDataFrame([(b,) for b in bodies], "value string").select(F.lit(None).cast("string").alias("key"), "value")
    assert flatten_orders(messages).count() == 0
