"""Text and lineage operators on small made-up inputs."""

from pyspark.sql import functions as F

from quarterlens.functions.porter import stem


def test_porter_known_stems():
    cases = {"caresses": "caress", "ponies": "poni", "relational": "relat", "conditional": "condit",
             "hopping": "hop", "agreed": "agre", "happy": "happi", "generalization": "gener",
             "electrical": "electr", "adjustable": "adjust", "controll": "control", "is": "is"}
    for word, expected in cases.items():
        assert stem(word) == expected, word


# A made-up tool log for the test: noise, a statement with two branches and a
# statement whose target is a plain path literal.
LOG = [
    "2024-01-01 INFO noise",
    "SQL statement: INSERT / INTO results (target)",
    "SELECT CASE WHEN a.kind = 1 THEN '/SCHA_1/ITEM0001/' WHEN a.kind = 2 AND b.flag = 1 "
    "THEN '/rpt/SCHA_2/ITEM0002/' END",
    "FROM store.accounts a JOIN store.flags b ON a.id = b.id",
    "WHERE a.active = 1",
    "2024-01-01 INFO more noise",
    "\tSQL statement: INSERT / INTO results (target)",
    "\tSELECT '/SCHB_3/ITEM0003/' AS target, SUM(a.amt) AS amt",
    "\tFROM gl.balances a",
]
