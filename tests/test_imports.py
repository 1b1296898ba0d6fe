"""Every library module imports without a running Spark session."""

import os
import pkgutil
import subprocess
import sys

import dockstats


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(dockstats.__path__, "dockstats.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    code += "from pyspark.sql import SparkSession\nassert SparkSession.getActiveSession() is None\n"
    root = os.path.dirname(os.path.dirname(os.path.abspath(dockstats.__file__)))
    result = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120)
    assert result.returncode == 0, result.stderr[-2000:]
    assert len(names) > 15
