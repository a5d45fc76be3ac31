"""Verify that task code is pickled by value, so executors do not need the package installed."""

import importlib
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

import fitwright

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = (
    "import pickle, sys; sys.modules['fitwright'] = None; pickle.load(sys.stdin.buffer)"
)


def test_every_module_can_be_unpickled_without_the_package():
    module_names = [
        module.name
        for module in pkgutil.walk_packages(fitwright.__path__, "fitwright.")
        if not module.ispkg
    ]
    pickled_modules = cloudpickle.dumps(
        [importlib.import_module(name) for name in module_names]
    )
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=pickled_modules,
        check=True,
    )
