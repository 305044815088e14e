"""Joins over lists of tables and stacked tables on small rows."""

from quarterlens.operators.relational import left_join_all, stack_tables


def test_left_joins_keep_every_row_of_the_first_table(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, x string")
    second = spark.createDataFrame([(1, 10)], "id int, y int")
    third = spark.createDataFrame([(2, 5), (3, 7)], "id int, z int")
    found = left_join_all([first, second, third], ["id"])
    assert sorted(tuple(r) for r in found.collect()) == [(1, "a", 10, None), (2, "b", None, 5)]


def test_stacked_tables_fill_missing_columns_and_name_their_source(spark):
    first = spark.createDataFrame([(1, "a")], "id int, x string")
    second = spark.createDataFrame([(2,), (2,)], "id int")
    found = stack_tables([first, second], ["old", "new"])
    assert found.columns == ["id", "x", "source"]
    assert sorted(map(tuple, found.collect())) == [(1, "a", "old"), (2, None, "new"), (2, None, "new")]
