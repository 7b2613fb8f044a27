"""rosterlens: audit a course catalogue against its timetable on Apache Spark.

The catalogue declares, per subject, its guarantors and the rosters of
lecturers, exercise teachers and seminar leaders; the timetable records who
actually teaches each event.  The library lands both feeds, normalises their
multi-valued teacher lists, and runs consistency checks that reconcile the
declared rosters with the observed assignments, writing one report per
check.  Everything is expressed as DataFrame plans; Python runs inside tasks
only to encode or decode spreadsheets and to call the web service.
"""

from pyspark import cloudpickle as _cloudpickle

import rosterlens as _self

# Functions of this package that run inside Python workers (spreadsheet
# codecs, web-service fetches) are shipped with the task by value, so the
# package needs no separate install on the executors.
_cloudpickle.register_pickle_by_value(_self)

__all__ = ["jobs"]
