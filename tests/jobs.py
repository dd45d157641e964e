"""Job functions of the film lake by name, looked up in the plan modules."""

from crossrate.plans import checks, coverage, gold, ingest, profiling, refresh, silver, snapshots

_MODULES = (ingest, silver, gold, coverage, profiling, checks, refresh, snapshots)


class _Jobs(dict):
    def __missing__(self, name):
        for m in _MODULES:
            fn = getattr(m, name, None)
            if callable(fn):
                return fn
        raise KeyError(name)


JOBS = _Jobs()
