"""Entry points that run the roster job and reports on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pathspan.operators.rows import split_to_rows
from pathspan.plans.defaults import AS_OF, TRANSFER_COURTS, TRANSFER_LOCATIONS
from pathspan.plans.roster import identity, reports
from pathspan.plans.roster.current import refresh_roster
from pathspan.sources.inputs import read_input
from pathspan.workspace import new_run_folder


def current_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all offenses of inmates held only for the selected courts, sorted by name."""
    roster = read_input(spark, data_dir, "roster")
    folder = new_run_folder(spark, "roster")
    return refresh_roster(roster, TRANSFER_COURTS, TRANSFER_LOCATIONS, folder, AS_OF)


def roster_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all roster requests in one batch, each with its own courts, locations and time."""
    requests = read_input(spark, data_dir, "report_requests")
    return reports.process_roster_requests(
        read_input(spark, data_dir, "roster"), requests
    )


def split_parameter_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each report request's court and location lists into one numbered row per token."""
    requests = read_input(spark, data_dir, "report_requests")
    parameter_lists = requests.unpivot(
        "request_id", ["courts", "locations"], "list_name", "list"
    )
    return split_to_rows(parameter_lists, "list").drop("list")


def roster_blocking_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases in unlisted courts that block the transfer of the selected courts' inmates."""
    return reports.find_blocking_cases(
        read_input(spark, data_dir, "roster"), TRANSFER_COURTS, AS_OF
    )


def roster_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current inmates by facility, court and legal status, with all subtotals."""
    return reports.compute_headcounts(read_input(spark, data_dir, "roster"), AS_OF)


def transfer_pool_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project daily transfer-eligible and blocked counts per facility for the next 90 days."""
    return reports.project_transfer_eligibility(
        read_input(spark, data_dir, "roster"), TRANSFER_COURTS, AS_OF
    )


def transfer_gain_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inmates who would become eligible for transfer with each additional court."""
    roster = read_input(spark, data_dir, "roster")
    return reports.compute_transfer_gain(
        roster, TRANSFER_COURTS, TRANSFER_LOCATIONS, AS_OF
    )


def inmate_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group inmate numbers that appear to belong to the same person."""
    return identity.resolve_identities(read_input(spark, data_dir, "roster"))


def transfer_identity_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find eligible inmates who appear to have a blocking case under another inmate number."""
    roster = read_input(spark, data_dir, "roster")
    return identity.transfer_identity_risks(roster, TRANSFER_COURTS, AS_OF)
