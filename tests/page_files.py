"""A stand-in endpoint made up for the tests: pages are files of a folder, and a file ``broken`` names one that fails.

Spark's Python processes import it as ``tests.page_files``, so run the tests from the top of the repository.
"""

import os


def get(url, headers):
    folder, page = url.removeprefix("test://").split("/sales?page=")
    if headers["Authorization"] != "Bearer made-up":
        return 401, ""
    broken = os.path.join(folder, "broken")
    if os.path.exists(broken) and open(broken).read() == page:
        return 500, ""
    path = os.path.join(folder, page + ".json")
    return (200, open(path).read()) if os.path.exists(path) else (404, "")
