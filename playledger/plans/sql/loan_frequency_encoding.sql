SELECT application_id,
       if(zip_code <> '', count(*) OVER (PARTITION BY zip_code), NULL) AS zip_code_freq,
       if(addr_state <> '', count(*) OVER (PARTITION BY addr_state), NULL) AS addr_state_freq,
       if(emp_title <> '', count(*) OVER (PARTITION BY emp_title), NULL) AS emp_title_freq
FROM loan_applications
