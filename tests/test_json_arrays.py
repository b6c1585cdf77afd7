"""Records of JSON arrays read by byte range; all records are made up."""

import json

import pytest

from snaplog.sources.json_arrays import array_records

RECORDS = [
    {"name": "plain", "n": 1}, {"name": "braces } in { text }}", "n": 2}, {"name": 'quote \\" and \\\\', "deep": {"a": [{"b": "}"}], "c": {}}},
    {"name": "ünïcode 日本 }\n{", "n": None}, {}, {"name": "[", "list": [1, "]"]},
]


@pytest.mark.parametrize("indent", [None, 2])
def test_one_file_read_by_many_tasks(spark, scratch, indent):
    records = [{**r, "i": i} for i in range(300) for r in RECORDS]
    for name, part in {"all": records, "few": RECORDS, "none": []}.items():
        with open(f"{scratch}/{name}.json", "w", encoding="utf-8") as out:
            json.dump(part, out, indent=indent, ensure_ascii=indent is None)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert spark.read.option("lineSep", "}").text(f"{scratch}/all.json").rdd.getNumPartitions() > 8
        found = array_records(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name, part in {"all": records, "few": RECORDS}.items():
        own = sorted(json.dumps(json.loads(r.record), sort_keys=True) for r in found if r.file.endswith(f"{name}.json"))
        assert own == sorted(json.dumps(r, sort_keys=True) for r in part)
    assert len(found) == len(records) + len(RECORDS)


def test_cut_off_file(spark, scratch):
    with open(f"{scratch}/cut.json", "w") as out:
        out.write('[{"a": 1}, {"a": "x')
    assert sorted(r.record for r in array_records(spark, scratch).collect()) == ['{"a": "x', '{"a": 1}']
