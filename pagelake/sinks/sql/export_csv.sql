SELECT nullif(ts_code, '') AS ts_code, nullif(name, '') AS name,
       nullif(industry, '') AS industry, nullif(area, '') AS area
FROM stock_basic WHERE list_status = 'L'
