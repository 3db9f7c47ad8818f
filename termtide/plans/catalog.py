"""Registry of predefined queries by name, built from the public functions of the query modules."""

import inspect

from termtide.plans import (
    audits,
    corpus,
    files,
    lemmas,
    logs,
    models,
    scores,
    streams,
    vocabulary,
)

QUERIES = {
    name: query
    for module in (
        files,
        logs,
        lemmas,
        scores,
        streams,
        corpus,
        vocabulary,
        audits,
        models,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
