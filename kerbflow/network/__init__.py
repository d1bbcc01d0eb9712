"""Graph analyses with lookup zones as nodes and the trips between them as edges.

A single scan aggregates trips into edges. The iterative algorithms then run on those edges, whose
count is bounded by the size of the zone lookup rather than by trip volume.
"""
