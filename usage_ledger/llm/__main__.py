"""Run a corpus query over a data folder and write its result as Parquet."""

import argparse

from usage_ledger.llm.queries import CATALOG
from usage_ledger.session import build_session

parser = argparse.ArgumentParser(prog="python -m usage_ledger.llm", description=__doc__)
parser.add_argument("query", choices=CATALOG)
parser.add_argument("data_dir")
parser.add_argument("output", help="a folder that doesn't exist yet")
args = parser.parse_args()
CATALOG[args.query](build_session(), args.data_dir).write.parquet(args.output)
