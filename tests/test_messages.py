import datetime as dt

from twinseek.plans.search import prepared_requests
from twinseek.sources.messages import parse_requests, request_rejects, with_request_fields

# Request payloads below are made up for the test.
PAYLOADS = [
    (b'{"text": "remove duplicates", "tags": ["python"], "index": "q0000001"}', None),
    (b'{"index": "q0000002", "extra": 1, "tags": ["list", " set"], "text": "caf\\u00e9"}', None),
    (b'{"text": "", "tags": [], "index": "q0000003"}', None),
    (b'\xff\xfegarbage', "not_utf8"),
    (b'', "not_json"),
    (b'{bad', "not_json"),
    (b'{"text": "a", "tags": [], "index": "x"} trailing', "not_json"),
    (b'null', "not_object"),
    (b'[1, 2, 3]', "not_object"),
    (b'{"tags": ["python"], "index": "q0000004"}', "missing_field"),
    (b'{"text": null, "tags": ["python"], "index": "q0000005"}', "missing_field"),
    (b'{"text": "a", "tags": "python", "index": "q0000006"}', "wrong_type"),
    (b'{"text": "a", "tags": ["a", null], "index": "q0000007"}', "wrong_type"),
    (b'{"text": "a", "tags": [], "index": ""}', "wrong_type"),
    (b'{"text": 5, "tags": [], "index": "q0000008"}', "wrong_type"),
]


def _messages(spark, payloads):
    base = dt.datetime(2026, 10, 1)
    rows = [(0, i, base + dt.timedelta(minutes=i), None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_ts timestamp, "
                                       "msg_key binary, payload binary")


def test_parse_and_reject_reasons(spark):
    msgs = _messages(spark, [p for p, _ in PAYLOADS])
    parsed = {r.msg_offset: r for r in parse_requests(msgs).collect()}
    rejects = {r.msg_offset: r.reason for r in request_rejects(msgs).collect()}
    for i, (_, reason) in enumerate(PAYLOADS):
        assert parsed[i].valid == (reason is None)
        assert rejects.get(i) == reason
    assert parsed[1].text == "café" and parsed[1].tags == ["list", " set"]
    assert parsed[3].job is None


def test_dedupe_keeps_earliest_message(spark):
    same = b'{"text": "t", "tags": ["a"], "index": "job00001"}'
    other = b'{"text": "u", "tags": ["b"], "index": "job00001"}'
    base = dt.datetime(2026, 10, 1)
    rows = [(0, 0, base + dt.timedelta(hours=2), None, same),
            (1, 0, base, None, other),
            (0, 1, base + dt.timedelta(hours=3), None, same),
            (2, 5, base, None, b'{bad')]
    msgs = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_ts timestamp, "
                                       "msg_key binary, payload binary")
    got = prepared_requests(msgs).collect()
    assert len(got) == 1
    assert got[0].text == "u" and got[0].tags == ["b"] and got[0].copies == 3


def test_payload_is_one_document(spark):
    # Payloads made up for the test; each breaks the rule in another way.
    good = '{"index": "a", "text": "t", "tags": []}'
    cases = {good: None, good + " \n": None, good + '{"b":1}': "not_json", good + " }": "not_json", "[1,2] x": "not_json",
             "null null": "not_json", "5 abc": "not_json", "1,2": "not_json", "[1,2]": "not_object", "null": "not_object",
             good[:-1] + ', "text": "u"}': "not_json"}
    rows = spark.createDataFrame([(bytearray(k.encode()),) for k in cases], "payload binary")
    got = {bytes(r.payload).decode(): r.reason for r in with_request_fields(rows).collect()}
    assert got == cases
