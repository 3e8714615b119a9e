"""Persist a topology as three stored tables for use by downstream jobs."""

from functools import partial

from districtlens.execution import run_concurrently
from districtlens.operators.topology import Topology
from districtlens.sources.stored import JobOutput

_TABLES = ("features", "arcs", "refs")


def save_topology(topology: Topology, output: JobOutput) -> Topology:
    """Write the features, arcs and refs tables and return the topology reloaded from storage."""
    fields = vars(topology)
    metadata = {name: value for name, value in fields.items() if name not in _TABLES}
    writes = [
        partial(output.table(name).write, fields[name], **metadata) for name in _TABLES
    ]
    run_concurrently(output.spark, *writes)
    return load_topology(output)


def load_topology(output: JobOutput) -> Topology:
    """Load a topology written by `save_topology`."""
    tables = {name: output.table(name).read() for name in _TABLES}
    return Topology(**tables, **output.table("arcs").notes())
