import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
# Python workers import the library too.
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark():
    from veilgraph.session import build_session

    session = build_session(master="local[8]", shuffle_partitions=8)
    sc = session.sparkContext
    if not sc.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="veilgraph-test-ckpt-"))
    yield session
