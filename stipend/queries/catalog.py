"""Registry of all predefined queries, keyed by name."""

from inspect import getmembers, isfunction

from stipend.queries import changes, counting, learning, loading, reporting

QUERIES = {
    name: query
    for module in (reporting, loading, changes, counting, learning)
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
