import datetime as dt

from kassa.plans import warehouse

STAGED = "line string, year int, month int, day int"


def receipt(id_, items, vat="[]"):
    """A made-up receipt line."""
    return f'{{"id":"{id_}","docType":0,"createDate":"2021-06-20","sum":100,"items":{items},"vatAmounts":{vat}}}'


def test_loads_add_nothing_twice(spark, scratch):
    day = lambda n: dt.date(2021, 6, n)
    lines = [
        (receipt("a", '[{"itemCode":"X","itemSum":60},null,{"itemCode":"X","itemSum":60}]',
                 '[{"vatPercent":1800,"vatSum":60},{"vatPercent":1800,"vatSum":40}]'), 2021, 6, 20),
        (receipt("b", "null"), 2021, 6, 20), ("{broken", 2021, 6, 20),
        (receipt("a", '[{"itemCode":"Y"}]'), 2021, 6, 21),  # a copy on a later day
        (receipt("c", '[{"itemCode":"Z"}]'), 2021, 6, 22),
    ]
    staged = spark.createDataFrame(lines, STAGED)

    def tables():
        read = lambda name, *cols: sorted(map(tuple, spark.read.parquet(f"{scratch}/{name}").select(*cols).collect()))
        return (read("receipts", "id", "stage_date"), read("lines", "id", "position", "itemCode"),
                read("vat_entries", "id", "position", "vatSum"), read("rejects", "line", "reason"))

    warehouse.load_receipts(spark, staged, scratch, day(20), day(20))
    warehouse.load_receipts(spark, staged, scratch, day(21), day(22))
    want = ([("a", day(20)), ("b", day(20)), ("c", day(22))], [("a", 1, "X"), ("a", 3, "X"), ("c", 1, "Z")],
            [("a", 1, 60), ("a", 2, 40)], [("{broken", "malformed")])
    assert tables() == want
    warehouse.load_receipts(spark, staged, scratch, day(21), day(22))
    warehouse.load_receipts(spark, staged, scratch, day(20), day(20))
    assert tables() == want


def test_fields_at_every_depth():
    line = '{"a":[{"b":1},{"b":1.0},7],"A":null,"c":{"d":true,"e":"x"},"f":[]}'
    assert warehouse.json_fields(line) == {
        ("$", "object"), ("a", "array"), ("a[]", "object"), ("a[]", "integer"), ("a[].b", "integer"), ("a[].b", "number"),
        ("A", "null"), ("c", "object"), ("c.d", "boolean"), ("c.e", "string"), ("f", "array")}
    for line in (None, "", "[{}]", "{'a':1}", '{"a":NaN}', '{"a":1}{}', "[" * 100_000):
        assert warehouse.json_fields(line) == {("$", "invalid")}


def test_field_profile_counts_lines(spark, scratch):
    lines = [('{"a":[1,2]}', 2021, 6, 20), ('{"a":[1]}', 2021, 6, 20), ('{"\\ud800":1}', 2021, 6, 21), ("", 2021, 6, 21),
             ('{"":{"":1}}', 2021, 6, 22)]
    spark.createDataFrame(lines, STAGED).write.parquet(f"{scratch}/staged_receipts.parquet")
    got = sorted((r.stage_date.day, r.path, r.type, r.lines) for r in warehouse.archive_field_profile(spark, scratch).collect())
    assert got == [(20, "$", "object", 2), (20, "a", "array", 2), (20, "a[]", "integer", 2),
                   (21, "$", "invalid", 1), (21, "$", "object", 1), (21, "?", "integer", 1),
                   (22, "", "object", 1), (22, "$", "object", 1), (22, ".", "integer", 1)]
