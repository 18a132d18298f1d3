import pytest
from pyspark.sql import functions as F

from topiclens.operators import envelopes as E
from topiclens.operators.keyed import flat_map_values, rekey
from test_envelopes import _records


def test_flat_map_and_rekey(spark):
    df = spark.createDataFrame([("k1", "a b"), ("k2", "")], "key string, value string")
    out = flat_map_values(df, lambda v: F.split(v, " "))
    assert sorted((r.key, r.pos, r.value) for r in out.collect()) == [("k1", 0, "a"), ("k1", 1, "b"), ("k2", 0, "")]
    rk = rekey(out, F.upper("value"))
    assert sorted(r.key for r in rk.collect()) == ["", "A", "B"]


def test_batch_strict_mode_fails_on_bad_shape(spark):
    # made-up envelopes for the test, one wrongly shaped
    ok = E.strict_statuses(E.parse_envelopes(_records(spark, ['{"header":{},"Body":[]}', "{bad"])))
    assert sorted(r.status for r in ok.collect()) == ["malformed", "ok"]
    bad = E.strict_statuses(E.parse_envelopes(_records(spark, ['{"header":{},"Body":[]}', '{"Body":[]}'])))
    with pytest.raises(Exception):
        bad.collect()
