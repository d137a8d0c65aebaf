"""End-to-end CLI tests, from ingesting raw files to searching the exported snapshot."""

import pytest

from lotatlas.cli import KEY_CONFLICT_EXIT_CODE, build_parser, main
from lotatlas.registry import all_queries
from lotatlas.sources.store import read_tables
from lotatlas.sources.tables import GEOCODE_LEDGER, LOT_DETAILS
from tests import rows
from tests.support import Stopped, stopping, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path / "data",
        province_responses=[rows.province_response(1, 7, ["ONDIRA", "TORVANA"])],
        catalog_responses=[
            rows.catalog_page(
                1, 7, 1, [rows.record("wanted")], total_pages=2, province_id="p-ONDIRA"
            ),
            rows.catalog_page(
                2, 7, 1, [rows.record("elsewhere")], province_id="p-TORVANA"
            ),
        ],
        detail_responses=[rows.detail_response(1, rows.document("wanted", "Jl. Satu"))],
        geocode_responses=[rows.geocode_response(1, "Jl. Satu", (1, 2))],
        catalog_feed=[rows.feed_record(1, "a"), rows.feed_record(2, "a", id="another")],
        crawl_pages=[
            rows.crawl_page(
                1,
                "start",
                "https://auctions.example/lot",
                rows.list_html(["/here", "//other.example/there"]),
            ),
            rows.crawl_page(2, "detail", rows.listing_url(1), rows.detail_html("Ruko")),
        ],
    )


@pytest.fixture
def run(capsys):
    def run_command(command, expected_exit_code=0):
        assert main(command.split()) == expected_exit_code
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    "commands",
    [
        [
            "catalog {both} {scope}",
            "detail {both} --run-at 2026-05-01T08:00+07:00",
            "export --store {store} --output {map}",
        ],
        ["full {both} {scope} --all --output {map}"],
    ],
)
def test_ingest_export_and_search_end_to_end(run, data, tmp_path, commands):
    store = tmp_path / "store"
    snapshot = tmp_path / "snapshot"
    for command in commands:
        scope = "--run-id 7 --provinces ondi --max-pages 1"
        run(
            command.format(
                both=f"--data {data} --store {store}",
                scope=scope,
                store=store,
                map=snapshot,
            )
        )
    output = run(f"search --data {snapshot} --keywords TANAH --min-price 0")
    assert "Jl. Satu" in output and "elsewhere" not in output
    assert "Jl. Satu" not in run(f"search --data {snapshot} --max-price 0")
    assert "1 matches" in run(f"search --data {snapshot} --limit 0")


def test_retrying_interrupted_full_run_charges_quota_once(run, spark, data, tmp_path):
    command = f"full --data {data} --store {tmp_path / 'store'} --run-id 7 --provinces ondi --max-pages 1 --all"
    with stopping(after_commit=1), pytest.raises(Stopped):
        run(command)
    run(command)
    ledger_df, details_df = read_tables(
        spark, tmp_path / "store", GEOCODE_LEDGER, LOT_DETAILS
    )
    assert (ledger_df.first().used, details_df.first().latitude) == (1, 1.0)


def test_set_option_accepts_form_as_json(run, sample_dir):
    assert (
        "rumah"
        not in run(
            f'run filter_keywords --data {sample_dir} --set form={{"keywords":["nowhere"]}}'
        ).lower()
    )


def test_provinces_and_check_keys_commands(run, data, empty_dir):
    assert "2 provinces" in run(f"provinces --data {data}")
    assert "another,c-a" in run(f"check-keys --data {data}", KEY_CONFLICT_EXIT_CODE)
    run(f"check-keys --data {empty_dir}")


def test_listings_and_frontier_commands(run, data, tmp_path):
    assert "1 listings" in run(f"listings --data {data} --store {tmp_path / 'store'}")
    frontier_output = run(
        f'frontier --data {data} --layout {{"domain":"other.example"}}'
    )
    assert "/there" in frontier_output and "/here" not in frontier_output


def test_runs_query_by_name_with_parameters(run, spark, sample_dir, tmp_path):
    run(
        f"run limit_points --data {sample_dir} --set limit=3 --output {tmp_path / 'out'}"
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in all_queries())


def test_scope_options_require_run_id(capsys):
    with pytest.raises(SystemExit):
        main("catalog --data a --store b --provinces ondira".split())
    assert "--run-id" in capsys.readouterr().err


def test_retrying_interrupted_republish_of_bucketed_store_charges_quota_once(
    run, data, tmp_path
):
    path_args = f"--data {data} --store {tmp_path}/store"
    run(f"catalog {path_args} --run-id 7 --provinces ondi --max-pages 1")
    run(f"bucket {path_args} --buckets 2")
    with stopping(after_commit=2), pytest.raises(Stopped):
        run(f"republish {path_args} --output {tmp_path}/map")
    assert "added" in run(f"republish {path_args} --output {tmp_path}/map")
    assert "1 matches" in run(f"search --data {tmp_path}/map")
    assert len(list(tmp_path.glob("store/geocode_ledger/*"))) == 1
