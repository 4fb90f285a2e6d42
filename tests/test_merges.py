"""Test that synchronising a stored table detects every change without shuffling the full-width rows."""

import re

from regimewatch.operators import merges
from regimewatch.sources.keyed_table import KeyedTable
from regimewatch.sources.literals import create_local_df
from regimewatch.sources.storage import materialize
from tests.building import month


def test_synchronize_writes_only_changes_without_reshuffling_source_rows(
    spark, tmp_path, monkeypatch, capsys
):
    def make_panel_df(**values_by_country):
        return create_local_df(
            spark,
            [(country, month(0), *row) for country, row in values_by_country.items()],
            merges.OBSERVATION_SCHEMA,
        )

    table = KeyedTable(
        spark, str(tmp_path), merges.OBSERVATION_SCHEMA, merges.OBSERVATION_KEY
    )
    table.commit(
        make_panel_df(
            same=(1.0, None, 3.0),
            moved=(1.0, 2.0, None),
            revised=(1.0, 2.0, 3.0),
            gone=(None,) * 3,
        )
    )
    source_df = make_panel_df(
        same=(1.0, None, 3.0),
        moved=(1.0, None, 2.0),
        revised=(1.0, 2.0, 3.0 + 1e-15),
        new=(None,) * 3,
    )
    monkeypatch.setattr(
        merges, "materialize", lambda df: df.explain() or materialize(df)
    )
    changes_df = merges.synchronize(
        table, table.read(), merges.by_country(source_df), ["bond_yield_change"]
    )

    old_values = dict(changes_df.select("country", "old.bond_yield_change").collect())
    assert old_values == {"moved": 1.0, "revised": 1.0, "gone": None, "new": None}
    assert sorted(table.read().collect()) == sorted(source_df.collect())
    shuffles = re.findall("Exchange .*", capsys.readouterr().out)
    assert len(shuffles) == 2 and not any("obs_date" in shuffle for shuffle in shuffles)
