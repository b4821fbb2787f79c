"""Arrays and a priority queue that spill to files when they exceed a task's memory limit."""

import heapq
import uuid
from collections import Counter, deque
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyarrow.fs import LocalFileSystem

from kinmart.llm.arrays import run_start_mask, runs, stable_argsort
from kinmart.llm.storage import resolve_filesystem


class Workspace:
    """A scratch directory under ``parent`` for the spill files of one sort, created lazily and deleted on exit.

    ``max_in_memory`` is the maximum number of elements that each array or queue may keep in memory.
    """

    def __init__(self, parent: str, max_in_memory: int):
        self.memory, self.files_made = max_in_memory, 0
        self.system, parent_path = resolve_filesystem(parent)
        self._folder = f"{parent_path}/{uuid.uuid4().hex}"

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        if self.files_made:
            self.system.delete_dir(self._folder)

    def new_path(self) -> str:
        """Return the path for a new spill file."""
        if not self.files_made:
            self.system.create_dir(self._folder)
        self.files_made += 1
        return f"{self._folder}/{self.files_made}"

    def zeros(self, size: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it is large."""
        if not self._maps(size):
            return np.zeros(size, dtype)
        return np.asarray(np.memmap(self.new_path(), dtype, "w+", shape=size))

    def joined(self, chunks: Iterator[np.ndarray]) -> np.ndarray:
        """Concatenate byte arrays. Once they exceed the memory limit, stream them to a file and memory-map it."""
        buffered, size = [np.zeros(0, np.uint8)], 0
        for chunk in chunks:
            buffered.append(chunk)
            if self._maps(size := size + len(chunk)):
                with open(self.new_path(), "wb") as file:
                    file.writelines(chain(buffered, chunks))
                return np.asarray(np.memmap(file.name, np.uint8, "r"))
        return np.concatenate(buffered)

    def _maps(self, size: int) -> bool:
        """Return whether ``size`` exceeds the limit and the storage is local. Object stores cannot be memory-mapped."""
        return size > self.memory and isinstance(self.system, LocalFileSystem)


class SpillingQueue:
    """A priority queue of 64-bit entries, pushed and popped in batches. Equal priorities are popped in FIFO order.

    When the memory limit is exceeded, all buffered entries are spilled as one run sorted by priority. Each run is read
    back incrementally as its priorities are popped, and deleted once fully consumed.
    """

    def __init__(self, workspace: Workspace):
        self._workspace, self._in_memory = workspace, 0
        self._priorities: list[int] = []
        self._held: dict[int, deque[np.ndarray]] = {}
        self._stored: dict[int, deque[tuple[str, int, int]]] = {}
        self._unread: Counter[str] = Counter()

    def least(self) -> int | None:
        """Return the smallest priority, or None if the queue is empty."""
        while self._priorities and not (
            self._held[self._priorities[0]] or self._stored[self._priorities[0]]
        ):
            exhausted = heapq.heappop(self._priorities)
            del self._held[exhausted], self._stored[exhausted]
        return self._priorities[0] if self._priorities else None

    def push(self, priorities: np.ndarray, entries: np.ndarray) -> None:
        """Add entries, each with its own non-negative priority."""
        order = stable_argsort(priorities)
        priorities = priorities[order]
        entries = entries[order]
        starts, ends = runs(run_start_mask(priorities))
        for priority, start, end in zip(
            priorities[starts].tolist(), starts.tolist(), ends.tolist()
        ):
            if priority not in self._held:
                heapq.heappush(self._priorities, priority)
                self._held[priority], self._stored[priority] = deque(), deque()
            self._held[priority].append(entries[start:end].copy())
        self._in_memory += len(entries)
        if self._in_memory > self._workspace.memory:
            self._spill()

    def pop(self, priority: int, limit: int) -> np.ndarray:
        """Remove and return up to ``limit`` entries with the given ``priority``, oldest first."""
        spilled = self._stored.get(priority)
        buffered = self._held.get(priority)
        chunks = [np.zeros(0, np.int64)]
        while limit and (spilled or buffered):
            chunks.append(
                self._read(spilled, limit)
                if spilled
                else self._release(buffered, limit)
            )
            limit -= len(chunks[-1])
        return np.concatenate(chunks)

    def _release(self, buffered: deque, limit: int) -> np.ndarray:
        entries = buffered.popleft()
        if len(entries) > limit:
            buffered.appendleft(entries[limit:])
        self._in_memory -= min(len(entries), limit)
        return entries[:limit]

    def _read(self, spilled: deque, limit: int) -> np.ndarray:
        path, offset, count = spilled.popleft()
        if count > limit:
            spilled.appendleft((path, offset + limit, count - limit))
        with self._workspace.system.open_input_file(path) as run_file:
            entries = np.frombuffer(
                run_file.read_at(8 * min(count, limit), 8 * offset), np.int64
            )
        self._unread[path] -= len(entries)
        if not self._unread[path]:
            self._workspace.system.delete_file(path)
        return entries

    def _spill(self) -> None:
        path, offset = self._workspace.new_path(), 0
        with self._workspace.system.open_output_stream(
            path, compression=None
        ) as run_file:
            for priority in sorted(
                priority for priority, buffered in self._held.items() if buffered
            ):
                entries = np.concatenate(self._held[priority])
                run_file.write(entries.tobytes())
                self._stored[priority].append((path, offset, len(entries)))
                self._held[priority].clear()
                offset += len(entries)
        self._unread[path], self._in_memory = offset, 0
