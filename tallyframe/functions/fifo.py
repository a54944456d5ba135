"""The oldest-open-line matching step, shared by batch and streaming reconciliation.

Quantities travel as integers scaled by 10**4 (exact for DECIMAL(18,4)), so no
floating point or Python ``Decimal`` enters the loop.
"""

from __future__ import annotations

from collections import deque

SCALE = 10_000
COMPLETED = "Completed"
PARTIAL = "Partial"


class LineQueue:
    """Open invoice lines of one item, oldest first.

    Lines complete only at the head (a receipt goes whole to the oldest open
    line), so the queue holds exactly the item's open backlog: memory follows
    what is still unpaid, not the item's history.
    """

    __slots__ = ("lines",)

    def __init__(self, lines=None):
        # Each entry: [seq, line_no, parent_id, qty_total_scaled, filled_scaled]
        self.lines = deque(lines or ())

    def open_line(self, seq, line_no, parent_id, total_scaled, filled_scaled=0):
        self.lines.append([seq, line_no, parent_id, total_scaled, filled_scaled])

    def receive(self, qty_scaled):
        """Apply one receipt line; return (seq, line_no, parent_id, filled, status) or None."""
        if not self.lines:
            return None
        head = self.lines[0]
        head[4] += qty_scaled
        if head[4] >= head[3]:
            self.lines.popleft()
            return head[0], head[1], head[2], head[4], COMPLETED
        return head[0], head[1], head[2], head[4], PARTIAL
