"""Command-line interface: ``python -m martwright <command> --help``.

Each command exposes its job's parameters as options and prints the job's row counts as JSON.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from martwright.defaults import SEED
from martwright.estate import jobs as estate
from martwright.estate import market, raw_layer
from martwright.estate.tables import FileNames
from martwright.plans import estate_daily, portal_daily
from martwright.portal import jobs as portal
from martwright.portal.performance_mart import VARIANTS
from martwright.ready_made import QUERIES, publish_query
from martwright.session import build_session
from martwright.skills import jobs as skills
from martwright.streaming import jobs as streaming
from martwright.synthetic import jobs as synthetic

log = logging.getLogger(__name__)

COMMANDS: dict[str, Callable[..., Mapping]] = {
    "portal-load": portal.load_csv,
    "portal-clean": portal.clean,
    "portal-audit": portal.write_audits,
    "grade-mart": portal.update_grade_mart,
    "performance-mart": portal.update_performance_mart,
    "semester-report": portal.write_semester_report,
    "send-grades": portal.send_grades,
    "sync-grades": portal.sync_grades,
    "grade-script": portal.write_grade_script,
    "portal-daily": portal_daily.run,
    "estate-load": raw_layer.load,
    "estate-bucket": market.bucket_by_property,
    "estate-audit": estate.write_audits,
    "price-mart": estate.build_price_mart,
    "estate-charts": estate.write_chart_datasets,
    "estate-report": estate.build_mart_and_charts,
    "lenient-boxplot": estate.write_lenient_boxplot,
    "estate-graph": estate.build_graph,
    "estate-export": estate.export_csv,
    "estate-handover": estate.hand_over,
    "estate-daily": estate_daily.run,
    "skills-graph": skills.build_graph,
    "skills-infer": skills.infer,
    "skills-edit": skills.apply_edit_files,
    "skills-audit": skills.write_audit,
    "skills-report": skills.write_staffing_report,
    "skills-rdf": skills.export_rdf,
    "generate-company": synthetic.export_company,
    "generate-market": synthetic.export_market,
    "generate-registry": synthetic.export_registry,
    "stream": streaming.run_stream,
    "publish": publish_query,
}

# argparse settings for each job parameter. Database settings come from the environment instead,
# which keeps passwords out of the process list.
OPTIONS: dict[str, dict] = {
    "source": {"help": "location of the input tables"},
    "target": {"help": "location to publish to"},
    "mart": {"help": "location of the price mart"},
    "cleaned": {"help": "location of a cleaned log, to read instead of the source's"},
    "names": {
        "type": FileNames.parse,
        "help": """other tools' names: 'exchange', or JSON such as
            {"files": {"estate_owners": "owners"}, "headers": {"deal_date": "date"}}""",
    },
    "query": {
        "choices": list(QUERIES),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
    "table": {"help": "name of the table"},
    "strict": {
        "action": "store_true",
        "help": "fail instead of setting bad data aside",
    },
    "multiline": {
        "action": argparse.BooleanOptionalAction,
        "help": "allow line breaks in CSV fields; without, large files are not searched for them",
    },
    "single_files": {
        "action": "store_true",
        "help": "one sorted file per table, not a folder",
    },
    "buckets": {
        "type": int,
        "help": "number of buckets; by default it follows the tables' size",
    },
    "bucketed": {
        "action": "store_true",
        "help": "keep deals and properties in the same buckets",
    },
    "variant": {"choices": list(VARIANTS), "help": "which rules fill the mart"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "time stamp of the run; default now, UTC",
    },
    "run_id": {"help": "name of the run, such as its date; the same name resumes it"},
    "stop_after": {"help": "last stage to run"},
    "requirements": {"help": "CSV of position_id, competency_id to add"},
    "grants": {"help": "CSV of employee_id, full_name, knowledge_id to add"},
    "waivers": {"help": "CSV of position_id, competency_id to remove"},
    "revocations": {"help": "CSV of employee_id, knowledge_id to remove"},
    "infer_again": {
        "action": argparse.BooleanOptionalAction,
        "help": "replace the inferred facts",
    },
    "incremental": {
        "action": "store_true",
        "help": "infer again only for the employees touched",
    },
    "employees": {"type": int, "help": "number of employees"},
    "departments": {"type": int, "help": "number of departments"},
    "positions": {"type": int, "help": "number of positions"},
    "owners": {"type": int, "help": "number of owners"},
    "properties": {"type": int, "help": "number of properties"},
    "deals": {"type": int, "help": "number of deals"},
    "seed": {"type": int, "help": f"the same seed gives the same rows; default {SEED}"},
    "today": {
        "type": date.fromisoformat,
        "help": "last date to generate; default today, UTC",
    },
    "stream": {
        "choices": list(streaming.STREAMS),
        "help": "which result to keep current",
    },
    "inbox": {"help": "folder in which Parquet files arrive"},
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "files_per_batch": {"type": int, "help": "most files in one batch"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    cli_defaults = {"run_time": now, "today": now.date(), "seed": SEED}
    parser = argparse.ArgumentParser(
        prog="martwright", description="Run a Martwright job."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in OPTIONS:
                continue
            default = cli_defaults.get(parameter.name, parameter.default)
            kwargs = (
                {"required": True}
                if default is parameter.empty
                else {"default": default}
            )
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(flag, **kwargs, **OPTIONS[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job. Return exit code 1 if the job or any of its tables failed."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    try:
        row_counts = COMMANDS[command](build_session(f"martwright {command}"), **args)
    except Exception:
        log.exception("%s failed", command)
        return 1
    print(json.dumps(row_counts, sort_keys=True))
    return int(None in row_counts.values())
