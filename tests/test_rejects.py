"""Broken JSON lines are set aside with their text; good ones load as before."""

import os

from pitwall import feeds as fd
from pitwall.sources.landing import DeliveredFiles
from pitwall.sources.rejects import checked_json_lines

# Lines made up for the test.
GOOD = ['{"driverId": 1, "name": {"forename": "Ada", "surname": null}, "dob": "1990-01-02"}', '  {"driverId": null} ', "{}"]
BROKEN = [
    '{"driverId": 2', '{"driverId": "two"}', '{"driverId": 2.5}', '{"driverId": 3} x', '{"driverId": 3}{"driverId": 4}',
    '[{"driverId": 5}]', "7", "null", "nonsense", '{"driverId": 6, "dob": "soon"}', '{"driverId": 7, "name": "Ada"}',
    '{"driverId": 99999999999999999999}',
]


def test_lines_are_good_or_set_aside_whole(spark, scratch):
    day = "2021-03-21"
    path = os.path.join(scratch, day, fd.DRIVERS.file_name)
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([*GOOD, "", *BROKEN, BROKEN[0]]) + "\n")
    source = DeliveredFiles(scratch, [day], rejects=f"{scratch}/rejects")
    rows = source.read(spark, fd.DRIVERS, day)
    assert rows.schema == fd.DRIVERS.raw_schema
    plain = DeliveredFiles(scratch, [day]).read(spark, fd.DRIVERS, day).collect()[: len(GOOD)]
    assert sorted(map(str, rows.collect())) == sorted(map(str, plain))
    assert sorted(r.record for r in source.read_rejects(spark, fd.DRIVERS, day).collect()) == sorted([*BROKEN, BROKEN[0]])
    checked = checked_json_lines(spark, path, fd.DRIVERS.raw_schema).where("record is not null").drop("record")
    assert all(v is None for r in checked.collect() for v in r)
