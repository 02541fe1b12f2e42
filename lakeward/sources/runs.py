"""One run at a time, across processes and machines.

Every run writes a numbered marker into a folder that all of them share, and
renews it while it works.  A run that finds a marker being renewed gives up.
Markers of runs that were stopped stay as they are, so a rerun goes ahead.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BEAT_SECONDS = 3.0


class AlreadyRunning(RuntimeError):
    """Another run holds the folder."""


@contextmanager
def only_run(spark: SparkSession, folder: str, beat: float = BEAT_SECONDS) -> Iterator[None]:
    """Hold ``folder`` while the body runs, or raise ``AlreadyRunning``.

    Where other markers exist, this first waits for three beats to see whether
    one of them is renewed.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    files = hadoop(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(hadoop(folder))

    def beats() -> dict[str, tuple[int, int]]:
        found = files.listStatus(hadoop(folder))
        return {f.getPath().getName(): (f.getModificationTime(), f.getLen()) for f in found}

    before = beats()
    if before:
        time.sleep(3 * beat)
        now = beats()
        if any(name in now and now[name] != seen for name, seen in before.items()) or set(now) - set(before):
            raise AlreadyRunning(f"another run is at work: see {folder}")
    marker = hadoop(f"{folder}/{max((int(n) for n in before), default=0) + 1:09d}")
    # Of several runs that come this far, one makes the file.
    if not files.createNewFile(marker):
        raise AlreadyRunning(f"another run has just started: see {folder}")
    done = threading.Event()

    def renew() -> None:
        length = 0
        while not done.wait(beat):
            length = length % 64 + 1  # seen even where times are coarse
            out = files.create(marker, True)
            out.write(bytearray(length))
            out.close()

    keeper = threading.Thread(target=renew, daemon=True)
    keeper.start()
    try:
        yield
    finally:
        done.set()
        keeper.join()
        files.delete(marker, False)
