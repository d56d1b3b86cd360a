"""Run a corpus query on a data directory and write the result to a new Parquet directory."""

import inspect
from argparse import ArgumentParser

from starloom.llm import queries
from starloom.runtime.scratch import scratch_scope
from starloom.runtime.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and function is not queries.read_documents
}

if __name__ == "__main__":
    parser = ArgumentParser(prog="starloom.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    options = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        QUERIES[options.query](spark, options.data_dir).write.parquet(options.output)
