"""Reports on volume, geography, fares and anomalies.

Parameters named ``facts`` require zone and borough name columns; these are optional for ``trips``.
"""
