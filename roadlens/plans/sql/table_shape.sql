SELECT count(*) AS n_rows, 18 AS n_columns, ['Num_Acc','an','mois','jour','hrmn','lum','agg','int','atm','col','com','adr','gps','lat','long','dep','year','batch_file'] AS columns FROM raw_accidents
