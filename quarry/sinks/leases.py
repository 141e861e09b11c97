"""Leases: one writer at a time on a table, whatever process it runs in.

A writer takes the table's lease before it writes and renews it while it goes on.  Another
writer is refused until the lease ends, so a writer that died blocks the table for ``duration`` at most.
A writer that was only asleep finds its lease gone when it checks it before changing files.

Each lease is a numbered file beside the table.  It is put in place by a rename that
fails if the number is taken, so of two writers that ask at once only one gets it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class LeaseHeld(RuntimeError):
    """Another writer holds the table."""


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


class TableLease:
    """The lease of the table at ``path`` for the writer named ``holder``; ``clock`` tells the time."""

    def __init__(self, spark: SparkSession, path: str, holder: str, clock: Callable[[], datetime] = utc_now,
                 duration: timedelta = timedelta(minutes=10)):
        self.holder, self.clock, self.duration = holder, clock, duration
        self._hadoop, self._gateway = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._gateway
        folder, _, table = path.rstrip("/").rpartition("/")
        self._folder = f"{folder}/_leases/{table}"
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._hadoop.Path(self._folder).getFileSystem(conf)
        self._files = self._hadoop.FileContext.getFileContext(self._fs.getUri(), conf)
        self._own: int | None = None  # number of the lease that this object took last

    def _latest(self) -> tuple[int, str | None, datetime | None]:
        """Number, holder and end of the table's latest lease."""
        path = self._hadoop.Path(self._folder)
        if not self._fs.exists(path):
            return 0, None, None
        names = [f.getPath().getName() for f in self._fs.listStatus(path)]
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, None, None
        stream = self._fs.open(self._hadoop.Path(f"{self._folder}/{number}"))
        try:
            record = json.loads(stream.readUTF())
        finally:
            stream.close()
        return number, record["holder"], datetime.fromisoformat(record["until"])

    def _put(self, number: int, until: datetime) -> None:
        draft, final = (self._hadoop.Path(f"{self._folder}/{n}") for n in (f"_{uuid.uuid4().hex}", number))
        stream = self._fs.create(draft, False)
        stream.writeUTF(json.dumps({"holder": self.holder, "until": until.isoformat()}))
        stream.close()
        try:
            self._files.rename(draft, final, self._gateway.new_array(self._hadoop.Options.Rename, 0))
        except Py4JJavaError as err:
            self._fs.delete(draft, False)
            if self._fs.exists(final):
                raise LeaseHeld(f"another writer took {self._folder} first") from err
            raise
        if self._own is not None:
            self._fs.delete(self._hadoop.Path(f"{self._folder}/{self._own}"), False)
        self._own = number

    def take(self) -> None:
        """Take the lease or renew it; raises ``LeaseHeld`` while another writer has it."""
        number, holder, until = self._latest()
        now = self.clock()
        if holder is not None and until > now and holder != self.holder:
            raise LeaseHeld(f"{holder} holds {self._folder} until {until}")
        if number != self._own or until - now < self.duration / 2:
            self._put(number + 1, now + self.duration)

    def check(self) -> None:
        """Raise ``LeaseHeld`` unless the lease taken by this object is still the latest and runs."""
        number, _, until = self._latest()
        if self._own is None or number != self._own or until <= self.clock():
            raise LeaseHeld(f"{self.holder} no longer holds {self._folder}")

    def release(self) -> None:
        """End the lease now, if this object still has it."""
        number = self._latest()[0]
        if self._own is not None and number == self._own:
            self._put(number + 1, self.clock())
