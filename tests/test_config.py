"""Tests for config files, the config table, and the job that syncs them."""

import json
from pathlib import PurePosixPath

import pytest
import yaml

from smeltery.config import documents, queries
from smeltery.config.specs import TableSpec
from smeltery.entities import ENTITIES
from smeltery.errors import JobRefused
from smeltery.inputs import Extract
from smeltery.plans.environment import (
    get_config_table,
    load_table_specs,
    prepare_environment,
)
from smeltery.plans.queries import environment_prep
from smeltery.plans.runlog import error_log_table, run_log_table
from tests.awkward import RETAIL_CONFIG
from tests.samples import (
    frame,
    collect_sorted_tuples,
    values,
    write_extract,
    write_files,
)

FILES_SCHEMA = "file_path string, file_text string"
MINIMAL_CONFIG_YAML = "source: {shop: {tables: [{name: t, primary_key_column: id}]}}"
EXISTING_ENTRIES = [("old", "t", "primary_key_column", "id")]


def test_validation_reports_first_matching_status_per_file(spark):
    expected = {
        "a: [": ("unreadable", None, None),
        "a: 1\n---\nb: 2": ("unreadable", None, None),
        "!!python/object:os.X {}": ("unreadable", None, None),
        "": ("no_source", None, None),
        "- source": ("no_source", None, None),
        "Source: {}": ("no_source", None, None),
        "source: {a: {tables: 1}, b: null}": ("bad_source", None, None),
        "source: {a: {tables: [1]}, b: {tables: null}}": ("bad_tables", None, None),
        "source: {a: {tables: [{}, t]}}": ("bad_entry", None, None),
        "source: {}": ("ok", 0, 0),
        "source: {a: {tables: [{changelog: {2024-01-01: added}}]}}": ("ok", 1, 1),
        "source: {a: {tables: [{foreign_key_columns: [{2024-01-01: x}]}]}}": (
            "ok",
            1,
            1,
        ),
        "source: {a: {}, b: {tables: [{name: t}, {name: t}, {}]}}": ("ok", 2, 3),
    }
    validated_df = documents.validate_config_files(
        frame(spark, FILES_SCHEMA, [(text, text) for text in expected])
    )
    assert {row[0]: row[2:] for row in validated_df.collect()} == expected


def test_only_directories_named_exactly_example_are_skipped(spark, tmp_path):
    expected = {
        "example/a": True,
        "/c/example/d/a": True,
        "/examples/a": False,
        "/example": False,
    }
    extract_dir = write_extract(
        tmp_path, {"config_files": [(path, "") for path in expected]}
    )
    validated_df = queries.config_file_check(spark, extract_dir)
    assert dict(collect_sorted_tuples(validated_df, "file_path", "skipped")) == expected


def test_known_settings_are_flattened_to_string_entries(spark):
    config_yaml = """
    source:
      shop:
        tables:
        - {name: a, table_name: unused, owner: ignored, primary_key_column: null}
        - {table_name: 2024, bronze_table_name: 1.5}
        - {foreign_key_columns: {z: [é, 1], a: null}}
    """
    parsed_df = documents.get_loadable_files(
        frame(spark, FILES_SCHEMA, [("shop.yml", config_yaml)])
    )
    assert collect_sorted_tuples(documents.flatten(parsed_df)) == [
        ("shop", "2024", "bronze_table_name", "1.5"),
        ("shop", "UNKNOWN_TABLE", "foreign_key_columns", '{"z": ["é", 1], "a": null}'),
        ("shop", "a", "primary_key_column", None),
    ]


def test_bundled_config_matches_default_retail_specs(lake, tmp_path):
    write_files(
        tmp_path, {"conf/a/b.yml": RETAIL_CONFIG.read_text(), "conf/example/c.yml": "["}
    )
    prepare_environment(lake, lake.config_folder, "uat")
    assert load_table_specs(lake, "retail") == [
        TableSpec.default(entity) for entity in ENTITIES
    ]
    log_rows = collect_sorted_tuples(
        run_log_table(lake).read(), "environment", "status", "records_processed"
    )
    assert log_rows == [("uat", "SUCCESS", 1)]

    version = get_config_table(lake).version()
    prepare_environment(lake, lake.config_folder, "uat")
    assert get_config_table(lake).version() == version


@pytest.mark.parametrize("second_file", ["", "source: []", MINIMAL_CONFIG_YAML])
def test_malformed_file_or_duplicate_setting_leaves_config_unchanged(
    spark, lake, tmp_path, second_file
):
    get_config_table(lake).overwrite(
        frame(spark, documents.ENTRY_SCHEMA, EXISTING_ENTRIES)
    )
    write_files(
        tmp_path, {"conf/a.yml": MINIMAL_CONFIG_YAML, "conf/b.yml": second_file}
    )
    with pytest.raises(JobRefused):
        prepare_environment(lake, lake.config_folder, "dev")
    assert collect_sorted_tuples(get_config_table(lake).read()) == EXISTING_ENTRIES
    assert values(run_log_table(lake).read(), "status") == ["FAILED"]
    assert values(error_log_table(lake).read(), "stage") == ["load_config"]


@pytest.mark.parametrize(
    "texts", [["source: {}"], [MINIMAL_CONFIG_YAML, "["], [MINIMAL_CONFIG_YAML] * 2]
)
def test_sync_plan_is_noop_for_empty_or_invalid_config(spark, tmp_path, texts):
    files = [(f"/conf/{i}.yml", text) for i, text in enumerate(texts)]
    extract_dir = write_extract(
        tmp_path, {"config_files": files, "config_entries": EXISTING_ENTRIES}
    )
    assert collect_sorted_tuples(queries.config_sync_plan(spark, extract_dir)) == [
        ("old", "t", "primary_key_column", "unchanged", "id", "id")
    ]


def test_config_load_and_sync_plan_match_reference_implementation(
    spark, sample_extract
):
    extract = Extract(spark, sample_extract)
    old = {row[:3]: row[3] for row in extract.table("config_entries").collect()}
    new = {}
    for path, text in extract.table("config_files").collect():
        if "example" in PurePosixPath(path).parent.parts:
            continue
        for source, source_config in yaml.safe_load(text)["source"].items():
            for table in source_config.get("tables", []):
                name = str(table.get("name", table.get("table_name", "UNKNOWN_TABLE")))
                for key in table.keys() & set(documents.SETTINGS):
                    value = table[key]
                    if isinstance(value, (dict, list)):
                        value = json.dumps(value, ensure_ascii=False)
                    new[source, name, key] = None if value is None else str(value)

    def get_action(key):
        if key in old and key in new:
            return "unchanged" if old[key] == new[key] else "update"
        return "insert" if key in new else "delete"

    assert collect_sorted_tuples(environment_prep(spark, sample_extract)) == [
        (*k, new[k]) for k in sorted(new)
    ]
    expected_plan = [
        (*key, get_action(key), old.get(key), new.get(key)) for key in sorted(old | new)
    ]
    assert (
        collect_sorted_tuples(queries.config_sync_plan(spark, sample_extract))
        == expected_plan
    )
