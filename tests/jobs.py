"""Finding a job function by its name in the library modules."""

from cumulus.plans import (
    actors, approx, games, home_win, league, league_graph, players, quality, runs, teammates, visitors, web,
)
from cumulus.streaming import web_streams

MODULES = [web, actors, games, league_graph, quality, approx, home_win, players, runs, league, teammates,
           visitors, web_streams]


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
