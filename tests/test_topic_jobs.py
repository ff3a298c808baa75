"""Topic jobs without a SQL form, checked against brute force on small and odd rows."""

import brute_force_rules as R
from helpers import envelopes
from keyflow.operators.envelope import decode_envelope


def test_decode_keeps_everything_but_bytes(spark):
    bodies = [None, b"", b"plain\n", "café \t".encode("utf-8"), b"\xff\xfeok"]
    keys = [None, "1", "073921", " 5 ", "x"]
    got = {r.offset: (r.key, r.value, r.topic, r.partition, r.timestampType)
           for r in decode_envelope(envelopes(spark, bodies, keys)).collect()}
    assert got[0] == (None, None, "orders", 0, 0)
    assert got[1] == ("1", "", "orders", 0, 0)
    assert got[2] == ("073921", "plain\n", "orders", 0, 0)
    assert got[3] == (" 5 ", "café \t", "orders", 0, 0)
    assert got[4][1].endswith("ok") and "�" in got[4][1]
