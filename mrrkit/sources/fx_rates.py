"""Month-end exchange rates to US dollars.

The rate table is a fixed list: EUR and INR month-end rates, January 2017 to
December 2024, in US dollars per unit of the currency. Callers with their own
rate history pass it as a DataFrame of the same shape instead.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FX_RATES_SCHEMA = T.StructType([
    T.StructField("month_ending", T.DateType(), False),
    T.StructField("type", T.StringType(), False),
    T.StructField("exchange_rate", T.DecimalType(10, 5), False),
])

# Month-end exchange rates (month_ending, pair, US dollars per unit), 2017-01
# through 2024-12: 96 EUR rows, then 96 INR rows.
MONTH_END_RATES = """\
2017-01-31,EUR to USD,1.0796
2017-02-28,EUR to USD,1.0578
2017-03-31,EUR to USD,1.0691
2017-04-30,EUR to USD,1.0900
2017-05-31,EUR to USD,1.1201
2017-06-30,EUR to USD,1.1412
2017-07-31,EUR to USD,1.1810
2017-08-31,EUR to USD,1.1908
2017-09-30,EUR to USD,1.1806
2017-10-31,EUR to USD,1.1638
2017-11-30,EUR to USD,1.1893
2017-12-31,EUR to USD,1.2005
2018-01-31,EUR to USD,1.2417
2018-02-28,EUR to USD,1.2218
2018-03-31,EUR to USD,1.2324
2018-04-30,EUR to USD,1.2079
2018-05-31,EUR to USD,1.1669
2018-06-30,EUR to USD,1.1683
2018-07-31,EUR to USD,1.1687
2018-08-31,EUR to USD,1.1629
2018-09-30,EUR to USD,1.1609
2018-10-31,EUR to USD,1.1319
2018-11-30,EUR to USD,1.1367
2018-12-31,EUR to USD,1.1450
2019-01-31,EUR to USD,1.1416
2019-02-28,EUR to USD,1.1372
2019-03-31,EUR to USD,1.1218
2019-04-30,EUR to USD,1.1214
2019-05-31,EUR to USD,1.1170
2019-06-30,EUR to USD,1.1380
2019-07-31,EUR to USD,1.1151
2019-08-31,EUR to USD,1.0982
2019-09-30,EUR to USD,1.0889
2019-10-31,EUR to USD,1.1156
2019-11-30,EUR to USD,1.1018
2019-12-31,EUR to USD,1.1227
2020-01-31,EUR to USD,1.1093
2020-02-29,EUR to USD,1.1034
2020-03-31,EUR to USD,1.1033
2020-04-30,EUR to USD,1.0952
2020-05-31,EUR to USD,1.1106
2020-06-30,EUR to USD,1.1234
2020-07-31,EUR to USD,1.1781
2020-08-31,EUR to USD,1.1939
2020-09-30,EUR to USD,1.1719
2020-10-31,EUR to USD,1.1647
2020-11-30,EUR to USD,1.1980
2020-12-31,EUR to USD,1.2272
2021-01-31,EUR to USD,1.2137
2021-02-28,EUR to USD,1.2076
2021-03-31,EUR to USD,1.1731
2021-04-30,EUR to USD,1.2025
2021-05-31,EUR to USD,1.2223
2021-06-30,EUR to USD,1.1858
2021-07-31,EUR to USD,1.1868
2021-08-31,EUR to USD,1.1807
2021-09-30,EUR to USD,1.1579
2021-10-31,EUR to USD,1.1559
2021-11-30,EUR to USD,1.1331
2021-12-31,EUR to USD,1.1326
2022-01-31,EUR to USD,1.1233
2022-02-28,EUR to USD,1.1192
2022-03-31,EUR to USD,1.1101
2022-04-30,EUR to USD,1.0546
2022-05-31,EUR to USD,1.0734
2022-06-30,EUR to USD,1.0483
2022-07-31,EUR to USD,1.0216
2022-08-31,EUR to USD,1.0051
2022-09-30,EUR to USD,0.9802
2022-10-31,EUR to USD,0.9896
2022-11-30,EUR to USD,1.0340
2022-12-31,EUR to USD,1.0706
2023-01-31,EUR to USD,1.0864
2023-02-28,EUR to USD,1.0597
2023-03-31,EUR to USD,1.0875
2023-04-30,EUR to USD,1.1034
2023-05-31,EUR to USD,1.0693
2023-06-30,EUR to USD,1.0866
2023-07-31,EUR to USD,1.1018
2023-08-31,EUR to USD,1.0850
2023-09-30,EUR to USD,1.0574
2023-10-31,EUR to USD,1.0593
2023-11-30,EUR to USD,1.0889
2023-12-31,EUR to USD,1.1050
2024-01-31,EUR to USD,1.0823
2024-02-29,EUR to USD,1.0805
2024-03-31,EUR to USD,1.0787
2024-04-30,EUR to USD,1.0683
2024-05-31,EUR to USD,1.0845
2024-06-30,EUR to USD,1.0707
2024-07-31,EUR to USD,1.0822
2024-08-31,EUR to USD,1.1083
2024-09-30,EUR to USD,1.1157
2024-10-31,EUR to USD,1.0858
2024-11-30,EUR to USD,1.0515
2024-12-31,EUR to USD,1.0393
2017-01-31,INR to USD,0.01478
2017-02-28,INR to USD,0.01493
2017-03-31,INR to USD,0.01542
2017-04-30,INR to USD,0.01554
2017-05-31,INR to USD,0.01551
2017-06-30,INR to USD,0.01551
2017-07-31,INR to USD,0.01558
2017-08-31,INR to USD,0.01562
2017-09-30,INR to USD,0.01527
2017-10-31,INR to USD,0.01539
2017-11-30,INR to USD,0.01546
2017-12-31,INR to USD,0.01564
2018-01-31,INR to USD,0.01570
2018-02-28,INR to USD,0.01535
2018-03-31,INR to USD,0.01536
2018-04-30,INR to USD,0.01504
2018-05-31,INR to USD,0.01480
2018-06-30,INR to USD,0.01460
2018-07-31,INR to USD,0.01459
2018-08-31,INR to USD,0.01413
2018-09-30,INR to USD,0.01377
2018-10-31,INR to USD,0.01354
2018-11-30,INR to USD,0.01431
2018-12-31,INR to USD,0.01429
2019-01-31,INR to USD,0.01408
2019-02-28,INR to USD,0.01411
2019-03-31,INR to USD,0.01447
2019-04-30,INR to USD,0.01436
2019-05-31,INR to USD,0.01433
2019-06-30,INR to USD,0.01449
2019-07-31,INR to USD,0.01451
2019-08-31,INR to USD,0.01395
2019-09-30,INR to USD,0.01410
2019-10-31,INR to USD,0.01410
2019-11-30,INR to USD,0.01392
2019-12-31,INR to USD,0.01401
2020-01-31,INR to USD,0.01399
2020-02-29,INR to USD,0.01393
2020-03-31,INR to USD,0.01324
2020-04-30,INR to USD,0.01307
2020-05-31,INR to USD,0.01322
2020-06-30,INR to USD,0.01322
2020-07-31,INR to USD,0.01337
2020-08-31,INR to USD,0.01369
2020-09-30,INR to USD,0.01362
2020-10-31,INR to USD,0.01339
2020-11-30,INR to USD,0.01355
2020-12-31,INR to USD,0.01368
2021-01-31,INR to USD,0.01371
2021-02-28,INR to USD,0.01370
2021-03-31,INR to USD,0.01371
2021-04-30,INR to USD,0.01343
2021-05-31,INR to USD,0.01376
2021-06-30,INR to USD,0.01346
2021-07-31,INR to USD,0.01343
2021-08-31,INR to USD,0.01368
2021-09-30,INR to USD,0.01350
2021-10-31,INR to USD,0.01331
2021-11-30,INR to USD,0.01339
2021-12-31,INR to USD,0.01319
2022-01-31,INR to USD,0.01333
2022-02-28,INR to USD,0.01326
2022-03-31,INR to USD,0.01317
2022-04-30,INR to USD,0.01307
2022-05-31,INR to USD,0.01289
2022-06-30,INR to USD,0.01271
2022-07-31,INR to USD,0.01260
2022-08-31,INR to USD,0.01256
2022-09-30,INR to USD,0.01223
2022-10-31,INR to USD,0.01207
2022-11-30,INR to USD,0.01229
2022-12-31,INR to USD,0.01206
2023-01-31,INR to USD,0.01225
2023-02-28,INR to USD,0.01212
2023-03-31,INR to USD,0.01217
2023-04-30,INR to USD,0.01222
2023-05-31,INR to USD,0.01211
2023-06-30,INR to USD,0.01219
2023-07-31,INR to USD,0.01216
2023-08-31,INR to USD,0.01208
2023-09-30,INR to USD,0.01202
2023-10-31,INR to USD,0.01201
2023-11-30,INR to USD,0.01201
2023-12-31,INR to USD,0.01202
2024-01-31,INR to USD,0.01208
2024-02-29,INR to USD,0.01207
2024-03-31,INR to USD,0.01201
2024-04-30,INR to USD,0.01199
2024-05-31,INR to USD,0.01203
2024-06-30,INR to USD,0.01199
2024-07-31,INR to USD,0.01194
2024-08-31,INR to USD,0.01191
2024-09-30,INR to USD,0.01192
2024-10-31,INR to USD,0.01188
2024-11-30,INR to USD,0.01178
2024-12-31,INR to USD,0.01172
"""


def fx_rate_rows() -> list[tuple[dt.date, str, Decimal]]:
    rows = []
    for line in MONTH_END_RATES.splitlines():
        day, pair, rate = line.split(",")
        rows.append((dt.date.fromisoformat(day), pair, Decimal(rate)))
    return rows


def fx_rates_table(spark: SparkSession) -> DataFrame:
    """The rate table as a DataFrame (192 rows, unique by month_ending and type).

    Its size is fixed by the list above, so it carries a broadcast hint: joins
    against it never shuffle the revenue rows."""
    return F.broadcast(spark.createDataFrame(fx_rate_rows(), FX_RATES_SCHEMA))
