"""Test that snapshot profiling is exact and that no task collects values from more than one column."""

import re

from route_adherence import Dataset
from route_adherence.ingest.snapshot import profile_tables
from tests.support import bag, physical_plan, write_tables


def test_profile_reads_one_column_per_scan(spark, tmp_path, either_scale):
    chains = [(1, "a"), (1, "A"), (2, "a "), (None, ""), (None, None), (1, "a")]
    dataset = Dataset(spark, write_tables(tmp_path, chains=chains))
    profile_df = profile_tables(
        {"chains": dataset.chains, "holidays": dataset.holidays}
    )
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(profile_df))
    assert sorted(read_schemas) == [
        "chain_code:bigint",
        "chain_name:string",
        "holiday_date:date",
    ]
    assert bag(profile_df) == bag(
        [
            ("chains", "chain_code", 6, 2, 2),
            ("chains", "chain_name", 6, 1, 4),
            ("holidays", "holiday_date", 0, 0, 0),
        ]
    )
