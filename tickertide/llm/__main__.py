"""``python -m tickertide.llm QUERY FOLDER``: run a corpus query from the command line."""

import inspect

from tickertide.cli import main
from tickertide.llm import queries

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if inspect.getmodule(function) is queries
}

if __name__ == "__main__":
    main(queries=QUERIES)
