"""Tests for the CLI and the job parameters it exposes."""

from districtlens.cli import build_parser, find_jobs, main
from tests.support import expected as want
from tests.support.tables import assert_rows_equal


def test_help_lists_every_job_with_description():
    help_text = " ".join(build_parser().format_help().split())
    assert all(f" {name} " in help_text for name in find_jobs())
    assert "plan_maps Write every plan, simplified" in help_text


def test_options_are_parsed_as_job_parameter_types():
    command = "publish_all_maps s3a://bucket/in --district 9 --years 2012 2014 --skip plans tracts"
    args = build_parser().parse_args(command.split())
    assert (args.data_dir, args.district) == ("s3a://bucket/in", 9)
    assert (args.years, args.skip) == ([2012, 2014], ["plans", "tracts"])


def test_office_and_parties_options_override_defaults(spark, world, out):
    options = ["--office", "Governor", "--parties", '{"green": "G"}', "--result", out]
    main(["precinct_results", world.path, *options])
    expected = [
        (state, year, key, want.percent(votes["G"], votes.total()))
        for (state, year, _, key), votes in want.tallies(world, "Governor").items()
    ]
    result = spark.read.parquet(out).dropna(subset="cntyvtd")
    assert_rows_equal(result.drop("total_votes", "green_votes"), expected)
