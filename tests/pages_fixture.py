"""Small saved-page tables built for tests; every name, ticker and page is made up."""

import datetime as dt

from pickrank import schemas


def ballot_html(blocks, charset="utf-8", extra=""):
    parts = []
    for name, tickers in blocks:
        rows = "".join(f"<tr><td>{i}</td><td>{t}</td></tr>" for i, t in enumerate(tickers, 1))
        parts.append(f'<div class="bx-corretoras" data-name="{name}"><table><tbody>{rows}</tbody></table></div>')
    return (f'<html><head><meta charset="{charset}"></head><body>{extra}{"".join(parts)}</body></html>'
            ).encode(charset)


def page(page_id, url, fetched_at, body, status=200, period=None):
    return (page_id, url, period, dt.datetime.fromisoformat(fetched_at), status, body)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.BALLOT_PAGES)


SITE = "https://www.site-a.example/carteira-recomendada"
OTHER = "https://www.site-b.example/carteira-recomendada"
