"""Tests that revision detection cost scales with input file size, not indicator catalog size."""

import re

from tests.plans import get_physical_plan
from tests.tables import month
from warnpanel import jobs
from warnpanel.plans.preparation import deliveries


def find_enclosing_calls(plan: str, call: str) -> set[str]:
    """Return the names of the functions in ``plan`` whose arguments contain the text ``call``."""
    call_stack, enclosing_calls = [], set()
    for match in re.finditer(r"(\w*)\(|\)", plan):
        if plan.startswith(call, match.start()):
            enclosing_calls.update(call_stack)
        call_stack = call_stack[:-1] if match[0] == ")" else [*call_stack, match[1]]
    return enclosing_calls


def test_csv_line_is_not_split_per_indicator(spark, tables, monkeypatch):
    catalog = [
        {"indicator_name": n, "column_no": ord(n), "title": n.upper()} for n in "abcd"
    ]
    csv_contents = [
        "sasdate,B,D\n1/1/2020,1.50,2",
        'sasdate,D,other,B,D\r\n2020-01-01,3,"x,y",1.5,9',
        "sasdate,A,C\n1/1/2020,1.5,3",
        "sasdate,B,D\n1/1/2020,7,7\n1/1/2020,1.5",
    ]
    tables.add(
        "csv_deliveries", [{"indicator_csv": content} for content in csv_contents]
    )
    tables.add("indicator_catalog", catalog)
    monkeypatch.setattr(deliveries, "store_parquet", lambda df, _: df)
    revisions = jobs.revisions_from_deliveries(spark, tables.dir)
    assert sorted(revisions.drop("area_id", "published_at").collect()) == [
        (2, month(0), "d", 1, 2.0, 3.0),
        (4, month(0), "d", 2, 3.0, None),
    ]
    enclosing_calls = find_enclosing_calls(get_physical_plan(revisions), "split(line#")
    assert enclosing_calls and "lambdafunction" not in enclosing_calls
