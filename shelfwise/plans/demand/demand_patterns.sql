-- uses: monthly_demand
SELECT item, count(*) AS active_months,
       date_diff('month', min(month), max(month)) / (count(*) - 1) AS mean_interval,
       var_pop(qty) / avg(qty) ** 2 AS cv_squared,
       if(round(mean_interval, 9) < 1.32,
          if(round(cv_squared, 9) < 0.49, 'smooth', 'erratic'),
          if(round(cv_squared, 9) < 0.49, 'intermittent', 'lumpy')) AS pattern
FROM monthly_demand
WHERE qty > 0
GROUP BY item
HAVING count(*) > 1
