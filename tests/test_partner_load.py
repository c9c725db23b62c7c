"""The durable load of partner files, over a few files made up for the tests."""

import datetime as dt

import pytest
from leadflow.sources.partner_files import AGREED, landed_files

GOOD = dict(line_no="1", partner_lead_id="p1", lead_id="L-1", source="Acme & Co", received_at="2026-05-04 7:34", first_name=" Ann ", last_name='O"Neil,\nJr',
            phone="(312) 555-0142", email="", consent_sms="yes", consent_call="t", property_zip="60601", lead_type="buyer", status="new")


def put(root, batch, landed, lines, names=AGREED, partner="Acme & Co"):
    folder = root / f"partner={partner}" / f"batch={batch}" / f"landed={landed.replace(':', '%3A')}"
    folder.mkdir(parents=True)

    def field(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'
    rows = [",".join(names)] + [",".join(field(line.get(n.strip().lower(), "x")) for n in names) for line in lines]
    (folder / "leads.csv").write_text("\n".join(rows) + "\n", encoding="utf-8")


@pytest.fixture
def drop(tmp_path):
    root = tmp_path / "drop"
    put(root, "B1", "2026-05-04 08:00:00", [GOOD, GOOD | dict(line_no="2", partner_lead_id="p2", lead_id="L-2", email=None),
                                            GOOD | dict(line_no="3", partner_lead_id="p3", lead_id="L-3", lead_type="renter")])
    # A retry, a lead id that is taken, and a new lead, with the columns in another order and case.
    put(root, "B2", "2026-05-05 08:00:00", [GOOD | dict(lead_id="L-9"), GOOD | dict(line_no="2", partner_lead_id="p4", lead_id="L-2"),
                                            GOOD | dict(line_no="3", partner_lead_id="p5", lead_id="L-5")], [f" {n.upper()}" for n in reversed(AGREED)])
    # A renamed and a new column; its lines count for nothing.
    put(root, "B0", "2026-05-03 08:00:00", [GOOD | dict(lead_id="L-0")], ["phone_number" if n == "phone" else n for n in AGREED] + ["Campaign"])
    put(root, "B3", "2026-05-06 08:00:00", [GOOD | dict(partner_lead_id="p6", lead_id="L-6")], [n for n in AGREED if n != "email"])
    return root


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    for i in range(40):
        put(tmp_path, f"B{i}", "2026-05-04 08:00:00", [GOOD])
    context = spark.sparkContext
    context.setJobGroup("listing", "folders of partner files")
    try:
        found = landed_files(spark, str(tmp_path))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * context.defaultParallelism < 40
    assert found.count() == 40
