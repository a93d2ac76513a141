"""Typed event and start tables, and packing back to raw lines."""

from pyspark.sql import functions as F

from clickloom.functions.sql import register_sql_functions
from clickloom.operators import logs as L
from clickloom.plans import inputs
from clickloom.schemas import COMMON_FIELDS, START_FIELDS


def test_event_table_payload_types(spark):
    # Made-up event line with odd payload values.
    line = (
        '1704067200000|{"ap":"app","cm":{"mid":"7"},"et":['
        '{"ett":"1","en":"comment","kv":{"comment_id":12,"userid":"34","p_comment_id":"x",'
        '"content":"hi","addtime":null,"other_id":1.5,"praise_count":3000000000,"reply_count":"-2","zz":1}},'
        '{"ett":"2","en":"comment","kv":"oops"},'
        '{"ett":"3","en":"display","kv":{"action":2,"goodsid":"g","place":true,"category":{"a":1}}}]}'
    )
    lines = spark.createDataFrame([("2025-06-01", line)], "dt string, line string")
    flat = L.flatten_event_logs(lines)
    comments = sorted(L.event_table(flat, "comment").collect(), key=lambda r: r.ett)
    assert [c.ett for c in comments] == ["1", "2"]
    first, second = comments
    assert (first.comment_id, first.userid, first.p_comment_id) == (12, 34, None)
    assert (first.content, first.addtime, first.other_id) == ("hi", None, None)
    assert (first.praise_count, first.reply_count) == (None, -2)
    assert second.comment_id is None and second.content is None
    display = L.event_table(flat, "display").first()
    assert (display.action, display.place, display.category, display.extend1) == ("2", "true", '{"a":1}', None)
    assert display.mid == "7" and display.uid is None and display.server_time == "1704067200000"


def test_start_table_round_trip(spark, sf001):
    table = L.start_log_table(inputs.start_lines(spark, sf001))
    again = L.start_log_table(L.pack_start_lines(table))
    cols = ["dt", *START_FIELDS]
    assert table.select(cols).exceptAll(again.select(cols)).count() == 0
    assert again.select(cols).exceptAll(table.select(cols)).count() == 0


def test_event_pack_round_trip(spark, odd_dir):
    flat = L.flatten_event_logs(inputs.event_lines(spark, odd_dir))
    packed = L.pack_event_lines(flat)
    again = L.flatten_event_logs(packed)
    cols = ["dt", *COMMON_FIELDS, "server_time", "event_name"]
    parsed = F.to_json(F.parse_json("event_json"))
    a = flat.select(*cols, parsed.alias("e"))
    b = again.select(*cols, parsed.alias("e"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert packed.filter(~F.col("line").contains('"ap":"app"')).count() == 0


def test_flatten_equals_two_step(spark, odd_dir):
    lines = inputs.event_lines(spark, odd_dir)
    one = L.flatten_event_logs(lines)
    two = L.explode_events(L.parse_event_logs(lines))
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_text_after_the_json_value_rejects_the_line(spark):
    # Made-up lines: one good, then two objects, stray characters, and a second array element.
    bodies = ['{"cm":{"mid":"1"},"et":[{"en":"ad"}]}%s' % tail for tail in ("", '{"en":"x"}', " junk}", ',{"a":1}')]
    lines = spark.createDataFrame([("2025-06-01", f"1704067200000|{b}") for b in bodies], "dt string, line string")
    assert L.parse_event_logs(lines).count() == 1
    assert L.flatten_event_logs(lines).count() == 1
    register_sql_functions(spark)
    fields = lines.select(F.expr("base_fields(line, 'mid')").alias("f")).collect()
    assert sorted(r.f != "" for r in fields) == [False, False, False, True]
    events = spark.createDataFrame([('[{"en":"ad"}]',), ('[{"en":"ad"}] []',)], "et string")
    events.createOrReplaceTempView("made_up_events")
    assert spark.sql("SELECT f.* FROM made_up_events e, LATERAL flat_events(e.et) f").count() == 1
    starts = spark.createDataFrame([('{"en":"start"}%s' % tail,) for tail in ("", '{"en":"start"}', " junk}")], "line string")
    assert L.start_log_table(starts).count() == 1


def test_pipe_inside_an_event_survives_packing(spark):
    # Made-up line whose event text holds an escaped pipe.
    line = '1704067200000|{"cm":{"mid":"1"},"et":[{"en":"comment","kv":{"content":"a\\u007cb"}}]}'
    flat = L.flatten_event_logs(spark.createDataFrame([("2025-06-01", line)], "dt string, line string"))
    again = L.flatten_event_logs(L.pack_event_lines(flat))
    assert [r.content for r in L.event_table(again, "comment").collect()] == ["a|b"]


def test_odd_device_fields_and_events_come_back_as_written(spark):
    # Made-up lines with odd field values, a zero, a repeated line and a null one.
    line = (
        '1704067200000|{"cm":{"mid":0,"MID":"x","uid":null,"vc":"","vn":[1,{"b":2.0}],"l":true,"extra":"y"},'
        '"et":[{"en":7,"n":0},{"en":null},{"en":{"a":-0}},[1],null]}'
    )
    lines = spark.createDataFrame([("d", line), ("d", line), ("d", None), ("d", '1|{"cm":[],"et":[{"en":"a"}]}')], "dt string, line string")
    base = L.parse_event_logs(lines).collect()
    assert [(r.mid, r.uid, r.vc, r.vn, r.l, r.sr) for r in base] == [("0", None, "", '[1,{"b":2.0}]', "true", None)] * 2
    assert {r.et for r in base} == {'[{"en":7,"n":0},{"en":null},{"en":{"a":-0}},[1],null]'}
    events = sorted((r.event_name, r.event_json) for r in L.flatten_event_logs(lines).collect())
    assert events == [("7", '{"en":7,"n":0}')] * 2 + [('{"a":-0}', '{"en":{"a":-0}}')] * 2


def test_flattening_parses_a_line_once_and_writes_an_event_once(spark, sf001):
    plan = L.flatten_event_logs(inputs.event_lines(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("parseJson"), plan.count("StructsToJsonEvaluator")) == (1, 1)


def test_base_table_parses_a_line_once_and_writes_its_events_once(spark, sf001):
    plan = L.parse_event_logs(inputs.event_lines(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("parseJson"), plan.count("StructsToJsonEvaluator")) == (1, 1)
